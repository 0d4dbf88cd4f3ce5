"""Stage raw records as postings with clean text, a stable key, posting date and role family."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.errors import require_columns
from hireloom.functions import dates
from hireloom.functions.keys import KEY_COLUMNS, job_id
from hireloom.functions.roles import TITLE_RULES, RolePhrases, role_from_title
from hireloom.functions.text import clean_text
from hireloom.support.skew import keep_first

# The date the snapshot was scraped, used as the reference for its relative dates.
SNAPSHOT_DATE = date(2022, 11, 20)

DETAIL_COLUMNS = ("salary", "description", "descriptions")
TEXT_COLUMNS = (*KEY_COLUMNS, *DETAIL_COLUMNS)
SOURCE_COLUMNS = (*TEXT_COLUMNS, "rating")

# Optional columns that define a raw record's input order, most significant first.
POSITION_COLUMNS = ("file_id", "file", "record_no", "row_no")
SCRAPE_COLUMNS = ("scrape_id", "scraped_at", "received_at")
SCRAPE_ORDER = ("scraped_at", "scrape_id")

STAGED_SCHEMA = (
    "job_id string, title string, company string, location string, rating double, "
    "posted_date date, posted_date_raw string, salary_raw string, job_link string, "
    "description_short string, description_full string, role_family string"
)
STAGED_SCRAPE_SCHEMA = (
    f"{STAGED_SCHEMA}, "
    "scrape_id bigint, scraped_at timestamp, received_at timestamp, scrape_date date"
)


def clean_text_columns(
    records: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Normalize whitespace in text columns and replace nulls with ``''``."""
    return records.withColumns({name: clean_text(name) for name in columns})


def assign_job_id(records: DataFrame) -> DataFrame:
    """Clean the five key columns and add their hash as ``job_id``."""
    return clean_text_columns(records, KEY_COLUMNS).withColumn(
        "job_id", job_id(*KEY_COLUMNS)
    )


def dedupe_postings(
    records: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by ``job_id``, keeping the first record.

    Records are ordered by input position by default. Without position columns, they are ordered
    by all columns so that the result is still deterministic.
    """
    position_columns = [name for name in POSITION_COLUMNS if name in records.columns]
    return keep_first(
        records, "job_id", order_by or position_columns or records.columns
    )


def resolve_posted_date(
    records: DataFrame, reference_date: date | Column = SNAPSHOT_DATE
) -> DataFrame:
    """Add ``posted_date``, parsed from the cleaned ``date_text``, and the ``date_rule`` applied."""
    return records.withColumns(
        {
            "date_rule": dates.date_rule("date_text"),
            "posted_date": dates.posted_date("date_text", F.lit(reference_date)),
        }
    )


def classify_role_by_title(
    records: DataFrame, rules: RolePhrases = TITLE_RULES
) -> DataFrame:
    """Add ``role_family`` by applying ordered rules to the cleaned ``title``."""
    return records.withColumn("role_family", role_from_title("title", rules))


def normalize_rating() -> Column:
    """Return ``rating`` as a double, with NaN converted to null."""
    return F.when(~F.isnan("rating"), F.col("rating").cast("double"))


def staging_columns(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and alias the twelve staging table columns, followed by the ``keep`` columns."""
    return records.select(
        "job_id",
        "title",
        "company",
        "location",
        normalize_rating().alias("rating"),
        "posted_date",
        F.col("date_text").alias("posted_date_raw"),
        F.col("salary").alias("salary_raw"),
        F.col("links").alias("job_link"),
        F.col("description").alias("description_short"),
        F.col("descriptions").alias("description_full"),
        "role_family",
        *keep,
    )


def stage_postings(
    raw: DataFrame,
    snapshot_date: date = SNAPSHOT_DATE,
    order_by: Sequence[str] | None = None,
    rules: RolePhrases = TITLE_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Transform a snapshot's raw records into one clean row per posting, using a single shuffle.

    Only the short key columns are cleaned before deduplication; the long text columns are cleaned
    once per posting. ``keep`` lists additional input columns to pass through.
    """
    require_columns(raw, SOURCE_COLUMNS, "the raw postings")
    return (
        raw.transform(assign_job_id)
        .transform(dedupe_postings, order_by)
        .transform(clean_text_columns, DETAIL_COLUMNS)
        .transform(resolve_posted_date, snapshot_date)
        .transform(classify_role_by_title, rules)
        .transform(staging_columns, keep)
    )


def stage_deliveries(
    deliveries: DataFrame, rules: RolePhrases = TITLE_RULES
) -> DataFrame:
    """Stage every delivered scrape, resolving relative dates against its UTC ``scrape_date``.

    Supports both batch and streaming DataFrames.
    """
    require_columns(deliveries, (*SCRAPE_COLUMNS, *SOURCE_COLUMNS), "the scrapes")
    return (
        deliveries.withColumn("scrape_date", dates.to_utc_date("scraped_at"))
        .transform(assign_job_id)
        .transform(clean_text_columns, DETAIL_COLUMNS)
        .transform(resolve_posted_date, F.col("scrape_date"))
        .transform(classify_role_by_title, rules)
        .transform(staging_columns, (*SCRAPE_COLUMNS, "scrape_date"))
    )


def stage_scrapes(deliveries: DataFrame, rules: RolePhrases = TITLE_RULES) -> DataFrame:
    """Deduplicate deliveries by ``scrape_id`` and stage them."""
    require_columns(deliveries, (*SCRAPE_COLUMNS, *SOURCE_COLUMNS), "the scrapes")
    return stage_deliveries(deliveries.dropDuplicates(["scrape_id"]), rules)


def coerce_dates(df: DataFrame, column: str = "posted_date") -> DataFrame:
    """Cast a column to date; unparsable values become null."""
    return df.withColumn(column, F.col(column).try_cast("date"))
