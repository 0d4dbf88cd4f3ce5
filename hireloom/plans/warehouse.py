"""Warehouse build pipeline: load CSV exports into the raw, staging and skills tables.

Each stage reads its upstream table, overwrites its own and returns the number of rows written.
"""

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators import skills, staging
from hireloom.plans.resume import (
    compute_folder_fingerprint,
    run_if_stale,
    compute_table_fingerprint,
)
from hireloom.sources.exports import read_exports, get_rejected_files
from hireloom.sources.tables import (
    JOB_SKILLS,
    RAW_POSTINGS,
    REJECTED_FILES,
    STAGED_POSTINGS,
    STAGED_SCRAPES,
    Warehouse,
    replace_day,
    replace_table,
    scan_table,
)
from hireloom.support import files
from hireloom.support.scratch import materialize

log = logging.getLogger(__name__)


def ingest_postings(warehouse: Warehouse, csv_path: str) -> int:
    """Load a CSV export, or a directory of them, into the raw table and record rejected files."""
    load_result = read_exports(warehouse.spark, csv_path)
    if num_rejected := warehouse.replace(
        REJECTED_FILES, get_rejected_files(load_result)
    ):
        log.warning(
            "Rejected %d files; see %s", num_rejected, warehouse.path(REJECTED_FILES)
        )
    return warehouse.replace(RAW_POSTINGS, load_result.rows)


def stage_postings(
    warehouse: Warehouse,
    snapshot_date: date = staging.SNAPSHOT_DATE,
    raw: DataFrame | None = None,
) -> int:
    """Build the staging table from ``raw``, which defaults to the warehouse's raw table."""
    raw = warehouse.read(RAW_POSTINGS) if raw is None else raw
    return warehouse.replace(
        STAGED_POSTINGS, staging.stage_postings(raw, snapshot_date)
    )


def extract_skills(warehouse: Warehouse, taxonomy: DataFrame) -> int:
    """Build the skills table from the staging table and a flat taxonomy."""
    mentions = skills.extract_skills(warehouse.read(STAGED_POSTINGS), taxonomy)
    return warehouse.replace(JOB_SKILLS, mentions)


def build_warehouse(
    spark: SparkSession,
    csv_path: str,
    taxonomy: DataFrame,
    output_dir: str,
    snapshot_date: date = staging.SNAPSHOT_DATE,
) -> dict[str, int]:
    """Run all three stages into ``output_dir`` and return the row count of each table.

    Stages that already completed on the same input are skipped. Rerunning therefore resumes an
    interrupted build and repeats only the stages affected by new files, dates or skills.
    """
    warehouse = Warehouse(spark, output_dir)
    raw_path, staged_path, skills_path = map(
        warehouse.path, (RAW_POSTINGS, STAGED_POSTINGS, JOB_SKILLS)
    )
    run_if_stale(
        spark,
        raw_path,
        [compute_folder_fingerprint(spark, csv_path)],
        lambda: ingest_postings(warehouse, csv_path),
    )
    run_if_stale(
        spark,
        staged_path,
        [compute_folder_fingerprint(spark, raw_path), snapshot_date],
        lambda: stage_postings(warehouse, snapshot_date),
    )
    run_if_stale(
        spark,
        skills_path,
        [
            compute_folder_fingerprint(spark, staged_path),
            compute_table_fingerprint(taxonomy),
        ],
        lambda: extract_skills(warehouse, taxonomy),
    )
    table_names = (RAW_POSTINGS, STAGED_POSTINGS, JOB_SKILLS)
    return {name: warehouse.read(name).count() for name in table_names}


def retag_skills(warehouse: Warehouse, taxonomy: DataFrame) -> DataFrame:
    """Sync the skills table with an updated taxonomy and return the changed rows.

    The new table is written to a draft directory before it overwrites the old one. If the
    overwrite is interrupted, the next run first restores the table from that draft.
    """
    spark = warehouse.spark
    staged = warehouse.read(STAGED_POSTINGS)
    staged_at = files.completed_at(spark, warehouse.path(STAGED_POSTINGS))
    drafts_dir = warehouse.path(f"{JOB_SKILLS}_drafts/{staged_at}")
    completed_drafts = files.complete_subfolders(spark, drafts_dir)
    if completed_drafts and not files.is_complete(spark, warehouse.path(JOB_SKILLS)):
        warehouse.replace(
            JOB_SKILLS, scan_table(spark, f"{drafts_dir}/{completed_drafts[-1]}")
        )
        log.warning(
            "Restored %s from %s, which can now be dropped", JOB_SKILLS, drafts_dir
        )
    existing = warehouse.read(JOB_SKILLS)
    changes = materialize(skills.diff_skill_mentions(staged, existing, taxonomy))
    if not changes.isEmpty():
        draft_path = f"{drafts_dir}/{datetime.now(UTC):%Y%m%d%H%M%S%f}"
        warehouse.replace(
            JOB_SKILLS,
            materialize(skills.apply_mention_changes(existing, changes), draft_path),
        )
        files.remove_own_folder(spark, draft_path)
    return changes


def stage_scrapes(warehouse: Warehouse, deliveries: DataFrame) -> int:
    """Build the staged scrapes table, partitioned by ``scrape_date``."""
    staged = staging.stage_scrapes(deliveries).hint("rebalance", "scrape_date")
    return replace_table(
        staged, warehouse.path(STAGED_SCRAPES), partition_by=["scrape_date"]
    )


def rebuild_scrape_day(warehouse: Warehouse, deliveries: DataFrame, day: date) -> int:
    """Overwrite only the ``day`` partition of the staged scrapes, even if the new data is empty."""
    scraped_at = F.col("scraped_at")
    day_start = datetime.combine(day, time(), UTC)
    day_deliveries = deliveries.filter(
        (scraped_at >= day_start) & (scraped_at < day_start + timedelta(days=1))
    )
    staged = staging.stage_scrapes(day_deliveries)
    return replace_day(staged, warehouse.path(STAGED_SCRAPES), "scrape_date", day)
