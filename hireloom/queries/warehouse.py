"""Queries that ingest, stage and tag postings, plus data quality checks for those steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.keys import KEY_COLUMNS
from hireloom.functions.text import to_sorted_string
from hireloom.operators import profiling, staging
from hireloom.operators.skills import attach_skills
from hireloom.plans import warehouse as build
from hireloom.queries.inputs import EXPORT_ARCHIVE, Inputs
from hireloom.sources.exports import unpack_exports, validate_exports
from hireloom.sources.tables import JOB_SKILLS, RAW_POSTINGS, STAGED_POSTINGS, Warehouse
from hireloom.support.scratch import new_scratch_path


def _prepare_export_folder(inputs: Inputs) -> str:
    folder = new_scratch_path(inputs.spark, "exports")
    unpack_exports(inputs.table(EXPORT_ARCHIVE), folder)
    return folder


def validate_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and missing columns of each archived CSV export."""
    return validate_exports(Inputs(spark, data_dir).table(EXPORT_ARCHIVE))


def ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived CSV exports and load all records from valid files into the raw table."""
    warehouse = Warehouse.in_scratch(spark)
    build.ingest_postings(warehouse, _prepare_export_folder(Inputs(spark, data_dir)))
    return warehouse.read(RAW_POSTINGS).drop("file")


def stage_postings(
    spark: SparkSession, data_dir: str, snapshot_date: date = staging.SNAPSHOT_DATE
) -> DataFrame:
    """Write and return the staging table: one cleaned row per posting, with its date and role."""
    warehouse = Warehouse.in_scratch(spark)
    build.stage_postings(warehouse, snapshot_date, Inputs(spark, data_dir).raw())
    return warehouse.read(STAGED_POSTINGS)


def taxonomy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-maintained taxonomy flattened to one cleaned row per category and skill."""
    return Inputs(spark, data_dir).taxonomy()


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of taxonomy skills mentioned in each staged posting."""
    return Inputs(spark, data_dir).warehouse(with_skills=True).read(JOB_SKILLS)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw, staging and skills tables from CSV exports; return postings with skills."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    build.build_warehouse(
        spark, _prepare_export_folder(inputs), inputs.taxonomy(), warehouse.root
    )
    postings = warehouse.read(STAGED_POSTINGS).select(
        "job_id",
        "title",
        "company",
        "rating",
        "salary_raw",
        "posted_date",
        "role_family",
    )
    postings_with_skills = attach_skills(postings, warehouse.read(JOB_SKILLS))
    return postings_with_skills.withColumn("skills", to_sorted_string("skills"))


def retag_after_taxonomy_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the skills table using the revised taxonomy and return the changed mentions."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(with_skills=True)
    return build.retag_skills(warehouse, inputs.taxonomy("revised_taxonomy"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct postings in the raw, staging and skills tables for reconciliation."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(with_skills=True)
    return profiling.table_row_counts(
        {
            RAW_POSTINGS: staging.assign_job_id(inputs.raw()),
            STAGED_POSTINGS: warehouse.read(STAGED_POSTINGS),
            JOB_SKILLS: warehouse.read(JOB_SKILLS),
        }
    )


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text columns of every raw record without deduplicating."""
    return staging.clean_text_columns(Inputs(spark, data_dir).raw())


def assign_job_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's ``job_id`` and key columns, to trace postings to source rows."""
    keyed = staging.assign_job_id(Inputs(spark, data_dir).raw())
    return keyed.select("row_no", "job_id", *KEY_COLUMNS)


def dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw records to one per posting, cleaning only the key columns."""
    return staging.dedupe_postings(staging.assign_job_id(Inputs(spark, data_dir).raw()))


def resolve_posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's date text and return the posted date and the rule applied."""
    cleaned = staging.clean_text_columns(Inputs(spark, data_dir).raw(), ["date_text"])
    return staging.resolve_posted_date(cleaned).select(
        "row_no", "date_rule", "posted_date"
    )


def classify_role_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a role family to each raw record using the title rules."""
    cleaned = staging.clean_text_columns(Inputs(spark, data_dir).raw(), ["title"])
    return staging.classify_role_by_title(cleaned).select(
        "row_no", "title", "role_family"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cleanliness, cardinality and length of each raw text column."""
    return profiling.raw_column_profile(Inputs(spark, data_dir).raw())


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings and report whether deduplicating them loses information."""
    return profiling.find_duplicate_postings(Inputs(spark, data_dir).raw())


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent titles that match no role rule, to help write new rules."""
    return profiling.unmatched_titles(Inputs(spark, data_dir).staged())
