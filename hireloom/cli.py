"""Command-line interface with one subcommand per job; most operate on a warehouse directory."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.errors import IncompleteOutputError, InputError
from hireloom.operators import dashboard, labeling, predictions
from hireloom.operators.labeling import PostingColumns
from hireloom.operators.skills import flatten_taxonomy
from hireloom.operators.splitting import TEST_FRACTION
from hireloom.operators.staging import SNAPSHOT_DATE, stage_deliveries
from hireloom.plans import classification, incremental
from hireloom.plans import warehouse as stages
from hireloom.plans.classification import (
    BLANK_SHEET_PATH,
    FINAL_SHEET_PATH,
    MODEL_PATH,
    PREFILLED_SHEET_PATH,
)
from hireloom.plans.incremental import MERGED_DIR, CurrentTables, PostingStore
from hireloom.queries.catalog import all_queries
from hireloom.session import get_session
from hireloom.sources.sheets import read_labels
from hireloom.sources.tables import JOB_SKILLS, PREDICTIONS, STAGED_POSTINGS, Warehouse
from hireloom.sources.taxonomy import read_taxonomy
from hireloom.streaming import monitors, postings
from hireloom.streaming.job import watch_exports, watch_scrapes
from hireloom.support import files
from hireloom.support.scratch import temporary_scratch

Command = Callable[[Warehouse, Namespace], None]

_STREAMING_JOBS = {
    "ingest": postings.IngestFiles,
    "postings": postings.StagePostings,
    "listing-skills": postings.ListingSkills,
    "predictions": postings.PredictRoles,
    "skill-trend": monitors.SkillTrend,
    "top-skills": monitors.WindowTopSkills,
    "spells": monitors.ListingSpells,
    "health": monitors.ScrapeHealth,
}


def _taxonomy(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return flatten_taxonomy(read_taxonomy(warehouse.spark, args.taxonomy))


def _stop_words(warehouse: Warehouse, args: Namespace) -> list[str]:
    if args.stop_words is None:
        return StopWordsRemover.loadDefaultStopWords("english")
    return files.read_text(warehouse.spark, args.stop_words).lower().split()


def _posting_columns(args: Namespace) -> PostingColumns:
    return PostingColumns(
        args.id_column, args.title_column, args.location_column, args.description_column
    )


def _sheet(warehouse: Warehouse, args: Namespace, default_path: str) -> DataFrame:
    return read_labels(warehouse.spark, args.sheet or warehouse.path(default_path))


def _show_report(title: str, df: DataFrame) -> None:
    """Collect and print a full report; the command's options determine its size."""
    print(title)
    print(df.toArrow().to_pandas(integer_object_nulls=True).to_string(index=False))


def _merged(warehouse: Warehouse, args: Namespace) -> PostingStore:
    return PostingStore(
        warehouse.spark, warehouse.path(MERGED_DIR), _taxonomy(warehouse, args)
    )


def _read_current_table(warehouse: Warehouse, name: str) -> DataFrame:
    return CurrentTables(warehouse).read(name)


def build(warehouse: Warehouse, args: Namespace) -> None:
    """Build the raw, staging and skills tables from CSV exports, resuming an interrupted run."""
    taxonomy_df = _taxonomy(warehouse, args)
    row_counts = stages.build_warehouse(
        warehouse.spark, args.csv, taxonomy_df, warehouse.root, args.snapshot_date
    )
    _merged(warehouse, args).retag()
    for table_name, row_count in row_counts.items():
        print(f"{table_name}: {row_count:,} rows")


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Load CSV exports into the raw table."""
    stages.ingest_postings(warehouse, args.csv)


def stage(warehouse: Warehouse, args: Namespace) -> None:
    """Build the staging table from the raw table."""
    stages.stage_postings(warehouse, args.snapshot_date)


def tag(warehouse: Warehouse, args: Namespace) -> None:
    """Build the skills table from the staging table."""
    stages.extract_skills(warehouse, _taxonomy(warehouse, args))
    _merged(warehouse, args).retag()


def retag(warehouse: Warehouse, args: Namespace) -> None:
    """Update the skills table after a taxonomy change."""
    changes_df = stages.retag_skills(warehouse, _taxonomy(warehouse, args))
    _merged(warehouse, args).retag()
    _show_report(
        "Changed mentions of the snapshot", changes_df.groupBy("change").count()
    )


def view(warehouse: Warehouse, args: Namespace) -> None:
    """Print the dashboard panels for the given filters."""
    panels_df = dashboard.skill_dashboard(
        _read_current_table(warehouse, STAGED_POSTINGS),
        _read_current_table(warehouse, JOB_SKILLS),
        role=args.role,
        location=args.location,
        date_range=(None, None) if args.undated else (args.start, args.end),
        top_n=args.top,
        trend_skill=args.skill,
        literal_location=not args.regex,
    )
    sort_amount = F.when(F.col("panel") != "trend", F.col("amount"))
    _show_report(
        "Dashboard", panels_df.orderBy("panel", "series", sort_amount.desc(), "item")
    )


def sample(warehouse: Warehouse, args: Namespace) -> None:
    """Write a random sample of postings to a blank label sheet."""
    postings_df = _read_current_table(warehouse, args.table)
    path = args.output or warehouse.path(BLANK_SHEET_PATH)
    classification.write_blank_sheet(
        postings_df, path, _posting_columns(args), args.size, args.seed
    )


def prefill(warehouse: Warehouse, args: Namespace) -> None:
    """Fill a label sheet with the rule-based roles."""
    blank_sheet_df = _sheet(warehouse, args, BLANK_SHEET_PATH)
    postings_df = _read_current_table(warehouse, args.table)
    path = args.output or warehouse.path(PREFILLED_SHEET_PATH)
    classification.write_prefilled_sheet(
        blank_sheet_df, postings_df, path, args.id_column, args.label_column
    )


def standardize(warehouse: Warehouse, args: Namespace) -> None:
    """Standardize free-text labels and write the final label sheet."""
    sheet_df = labeling.standardize_labels(
        _sheet(warehouse, args, PREFILLED_SHEET_PATH)
    )
    classification.write_final_sheet(
        sheet_df, args.output or warehouse.path(FINAL_SHEET_PATH)
    )


def recode(warehouse: Warehouse, args: Namespace) -> None:
    """Recode rule-based labels and write the final label sheet."""
    sheet_df = labeling.recode_labels(_sheet(warehouse, args, PREFILLED_SHEET_PATH))
    classification.write_final_sheet(
        sheet_df, args.output or warehouse.path(FINAL_SHEET_PATH)
    )


def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train and evaluate the role classifier on the final label sheet."""
    classification.train_role_classifier(
        warehouse,
        _read_current_table(warehouse, args.table),
        _sheet(warehouse, args, FINAL_SHEET_PATH),
        _stop_words(warehouse, args),
        _posting_columns(args),
        args.test_share,
        args.seed,
        args.max_rows,
        args.model_out,
        args.errors_out,
    )
    _show_report(
        "Training summary", warehouse.read(classification.TRAINING_SUMMARY_PATH)
    )
    metrics_df = warehouse.read(classification.CLASSIFICATION_REPORT_PATH)
    _show_report("Held-out scores", metrics_df.orderBy("label", "kind"))


def predict(warehouse: Warehouse, args: Namespace) -> None:
    """Score every posting with the saved classifier."""
    classification.predict_roles(
        _read_current_table(warehouse, args.table),
        args.model or warehouse.path(MODEL_PATH),
        args.output or warehouse.path(PREDICTIONS),
        _posting_columns(args),
    )


def classify(warehouse: Warehouse, args: Namespace) -> None:
    """Sample, prefill, recode, train and predict, rerunning only stale steps."""
    stop_words = _stop_words(warehouse, args)
    classification.label_train_score(
        warehouse, stop_words, args.size, args.test_share, args.seed
    )


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Print posting counts (overall and by location) and skill demand per predicted role."""
    predictions_df = warehouse.read(PREDICTIONS)
    staged_df = _read_current_table(warehouse, STAGED_POSTINGS)
    job_skills_df = _read_current_table(warehouse, JOB_SKILLS)
    _show_report(
        "Postings per predicted role",
        predictions.prediction_distribution(predictions_df),
    )
    _show_report(
        "Role mix by location",
        predictions.role_mix_by_location(staged_df, predictions_df, args.limit),
    )
    demand_df = predictions.skill_demand_by_predicted_role(
        job_skills_df, predictions_df, args.limit
    )
    _show_report("Skills per predicted role", demand_df)


def scrapes(warehouse: Warehouse, args: Namespace) -> None:
    """Stage a Parquet table of scrapes by day, rebuilding all days or a single day."""
    deliveries_df = warehouse.spark.read.parquet(args.source)
    if args.day:
        stages.rebuild_scrape_day(warehouse, deliveries_df, args.day)
    else:
        stages.stage_scrapes(warehouse, deliveries_df)


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a batch of scrapes into the postings, skills and listings tables used by reports."""
    batch_df = stage_deliveries(warehouse.spark.read.parquet(args.source))
    _merged(warehouse, args).merge(batch_df)
    listing_table = incremental.get_listing_table(
        warehouse.spark, warehouse.path(MERGED_DIR)
    )
    incremental.upsert_listings(listing_table, batch_df)
    posting_count = _read_current_table(warehouse, STAGED_POSTINGS).count()
    print(f"{posting_count:,} postings, {listing_table.read().count():,} listings")


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on a source directory, resuming from its checkpoint."""
    spark = warehouse.spark
    job_class = _STREAMING_JOBS[args.job]
    job_kwargs = {}
    if job_class is postings.IngestFiles:
        job_kwargs["watched"] = args.source
    if job_class is postings.PredictRoles:
        job_kwargs["model_path"] = args.model or warehouse.path(MODEL_PATH)
    if job_class in (
        postings.ListingSkills,
        monitors.SkillTrend,
        monitors.WindowTopSkills,
    ):
        job_kwargs["taxonomy"] = _taxonomy(warehouse, args)
    job = job_class(spark, warehouse.path(f"streams/{args.job}"), **job_kwargs)
    read_stream = watch_exports if job_class is postings.IngestFiles else watch_scrapes
    if args.every:
        job.start(
            read_stream(spark, args.source), processingTime=args.every
        ).awaitTermination()
    else:
        print(
            f"{args.job}: {job.catch_up(read_stream(spark, args.source)).count():,} rows"
        )


def query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a query on a directory of input tables and save the result under the query's name."""
    warehouse.replace(
        f"results/{args.name}", all_queries()[args.name](warehouse.spark, args.data)
    )


_OPTIONS = {
    "--csv": {"required": True, "help": "a CSV export, or a folder of them"},
    "--taxonomy": {"help": "a YAML file of skills by category (default: built in)"},
    "--snapshot-date": {"type": date.fromisoformat, "default": SNAPSHOT_DATE},
    "--role": {"default": "all"},
    "--location": {"default": "", "help": "text to look for in the location"},
    "--regex": {
        "action": "store_true",
        "help": "read the location as a regular expression",
    },
    "--start": {"type": date.fromisoformat, "default": date.min},
    "--end": {"type": date.fromisoformat, "default": date.max},
    "--undated": {
        "action": "store_true",
        "help": "ignore dates, so undated postings count too",
    },
    "--top": {"type": int, "default": dashboard.TOP_SKILLS},
    "--skill": {"help": "the skill whose trend is shown"},
    "--table": {"default": STAGED_POSTINGS, "help": "the warehouse table of postings"},
    "--id-column": {"default": "job_id"},
    "--title-column": {"default": "title"},
    "--location-column": {"default": "location"},
    "--description-column": {"default": "description_full"},
    "--label-column": {"default": "role_family"},
    "--sheet": {"help": "the label sheet to read (default: that of the step before)"},
    "--output": {"help": "where to write instead of the usual place in the warehouse"},
    "--model": {"help": "the stored model (default: the warehouse's)"},
    "--model-out": {"help": "where to store the model instead of in the warehouse"},
    "--errors-out": {
        "help": "where to write the misclassified rows instead of in the warehouse"
    },
    "--max-rows": {"type": int, "help": "most rows to fit on (default: all)"},
    "--stop-words": {
        "help": "a text file of words to ignore (default: Spark's English list)"
    },
    "--size": {"type": int, "default": labeling.SAMPLE_SIZE},
    "--test-share": {"type": float, "default": TEST_FRACTION},
    "--seed": {"type": int, "default": labeling.SEED},
    "--limit": {"type": int, "default": predictions.REPORT_ROWS},
    "job": {"choices": list(_STREAMING_JOBS)},
    "--source": {"required": True, "help": "where the scrapes or exports are"},
    "--day": {"type": date.fromisoformat, "help": "the only day to rebuild"},
    "--every": {"help": "keep running, with a trigger such as '1 minute'"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "the folder of input tables"},
}

_TABLE_OPTIONS = (
    "--table",
    "--id-column",
    "--title-column",
    "--location-column",
    "--description-column",
)
_TRAINING_OPTIONS = ("--stop-words", "--test-share", "--seed")

_COMMANDS: dict[Command, Sequence[str]] = {
    build: ("--csv", "--taxonomy", "--snapshot-date"),
    ingest: ("--csv",),
    stage: ("--snapshot-date",),
    tag: ("--taxonomy",),
    retag: ("--taxonomy",),
    view: (
        "--role",
        "--location",
        "--regex",
        "--start",
        "--end",
        "--undated",
        "--top",
        "--skill",
    ),
    sample: (*_TABLE_OPTIONS, "--size", "--seed", "--output"),
    prefill: ("--sheet", "--table", "--id-column", "--label-column", "--output"),
    standardize: ("--sheet", "--output"),
    recode: ("--sheet", "--output"),
    train: (
        *_TABLE_OPTIONS,
        *_TRAINING_OPTIONS,
        "--sheet",
        "--max-rows",
        "--model-out",
        "--errors-out",
    ),
    predict: (*_TABLE_OPTIONS, "--model", "--output"),
    classify: (*_TRAINING_OPTIONS, "--size"),
    report: ("--limit",),
    scrapes: ("--source", "--day"),
    merge: ("--source", "--taxonomy"),
    stream: ("job", "--source", "--every", "--taxonomy", "--model"),
    query: ("name", "--data"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hireloom", description="Job-posting analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of tables and models"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid or missing input exits with a message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hireloom").setLevel(logging.INFO)
    spark = get_session()
    try:
        with temporary_scratch(spark):
            args.command(Warehouse(spark, args.warehouse), args)
    except (InputError, IncompleteOutputError, FileNotFoundError) as error:
        raise SystemExit(f"hireloom: {error}") from error
