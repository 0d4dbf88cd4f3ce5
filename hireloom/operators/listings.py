"""Listing state, history and sessions. A listing is one non-empty ``job_link`` across scrapes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.dates import gap_exceeds_hours
from hireloom.functions.keys import content_digest
from hireloom.operators.staging import SCRAPE_ORDER
from hireloom.support.scratch import materialize
from hireloom.support.skew import range_buckets

STATE_COLUMNS = (
    "scrape_id",
    "title",
    "company",
    "location",
    "salary_raw",
    "role_family",
)
VERSION_COLUMNS = ("title", "location", "salary_raw")

# A longer gap than this between a listing's scrapes starts a new session.
SESSION_GAP_HOURS = 168


def filter_listing_scrapes(scrapes: DataFrame) -> DataFrame:
    """Keep only scrapes with a non-empty ``job_link``."""
    return scrapes.filter(F.col("job_link") != "")


def to_listing_states(scrapes: DataFrame) -> DataFrame:
    """Convert each scrape to a listing state, first and last seen at ``scraped_at``."""
    seen_columns = (
        F.col("scraped_at").alias(name) for name in ("first_seen", "last_seen")
    )
    return filter_listing_scrapes(scrapes).select(
        "job_link", *STATE_COLUMNS, *seen_columns
    )


def merge_listing_states(states: DataFrame) -> DataFrame:
    """Merge each listing's states, keeping the latest values and the overall time range.

    The output has the same schema as the input, and the merge is idempotent and order-independent,
    so stored states can be merged incrementally with new ones.
    """
    recency_key = F.struct("last_seen", "scrape_id")
    return states.groupBy("job_link").agg(
        *(F.max_by(name, recency_key).alias(name) for name in STATE_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _assign_versions(scrapes: DataFrame) -> DataFrame:
    """Add a ``version`` that increments when a listing's ``content`` changes between scrapes.

    Changes are counted within each range bucket of a listing, then offset by the changes in and
    between earlier buckets, using one summary row per bucket. This avoids skew by spreading a
    heavily scraped listing across tasks.
    """
    bucketed = range_buckets(scrapes, "job_link", *SCRAPE_ORDER)
    bucket_window = Window.partitionBy("job_link", "bucket").orderBy(*SCRAPE_ORDER)
    with_edits = bucketed.withColumn(
        "edited", F.col("content") != F.lag("content").over(bucket_window)
    ).withColumn("edits", F.count_if("edited").over(bucket_window))

    sort_key = F.struct(*SCRAPE_ORDER)
    listing_window = Window.partitionBy("job_link").orderBy("bucket")
    starts_new_version = ~F.col("opening").eqNullSafe(
        F.lag("closing").over(listing_window)
    )
    offsets = (
        with_edits.groupBy("job_link", "bucket")
        .agg(
            F.min_by("content", sort_key).alias("opening"),
            F.max_by("content", sort_key).alias("closing"),
            F.max("edits").alias("edits"),
        )
        .withColumn("started", starts_new_version.cast("long") + F.col("edits"))
        .withColumn(
            "first_version", F.sum("started").over(listing_window) - F.col("edits")
        )
        .select("job_link", "bucket", "first_version")
    )
    version = (F.col("first_version") + F.col("edits")).cast("int")
    return with_edits.join(offsets, ["job_link", "bucket"]).withColumn(
        "version", version
    )


def listing_history(scrapes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per listing and ``version``.

    A version is valid from its first scrape until the next version's first scrape. Any change to
    the title, location, salary or full description starts a new version, including a revert to
    earlier values.
    """
    content = content_digest(*VERSION_COLUMNS, "description_full").alias("content")
    hashed = filter_listing_scrapes(scrapes).select(
        "job_link", *SCRAPE_ORDER, *VERSION_COLUMNS, content
    )
    versions = materialize(
        _assign_versions(hashed)
        .groupBy("job_link", "version", *VERSION_COLUMNS)
        .agg(F.min("scraped_at").alias("valid_from"), F.count("*").alias("scrapes"))
    )
    end_times = versions.select(
        "job_link",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["job_link", "version"], "left").select(
        "job_link", "version", *VERSION_COLUMNS, "valid_from", "valid_to", "scrapes"
    )


def build_partial_sessions(
    scrapes: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Pre-aggregate distinct scrapes into one session per listing and ``gap_hours`` time bucket.

    Scrapes in the same bucket always share a session, so they can be combined before the shuffle.
    """
    time_bucket = F.floor(F.unix_seconds("scraped_at") / (gap_hours * 3600)).alias(
        "stretch"
    )
    return (
        filter_listing_scrapes(scrapes)
        .groupBy("job_link", time_bucket)
        .agg(
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            F.count("*").alias("scrapes"),
        )
        .drop("stretch")
    )


def merge_sessions(
    sessions: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Merge a listing's sessions that overlap or are at most ``gap_hours`` apart."""
    listing_window = Window.partitionBy("job_link").orderBy("first_seen", "last_seen")
    prev_end = F.max("last_seen").over(
        listing_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "returns", gap_exceeds_hours(prev_end, "first_seen", gap_hours)
        )
        .withColumn("spell", F.count_if("returns").over(listing_window))
        .groupBy("job_link", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("scrapes").alias("scrapes"),
        )
        .drop("spell")
    )
