"""Batch queries over the scrapes collected after the initial snapshot."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import demand, listings, reposts, sketches, staging
from hireloom.operators.skills import SkillMatcher, attach_skills
from hireloom.plans import incremental
from hireloom.plans import warehouse as build
from hireloom.queries.inputs import BATCHES, SCRAPES, Inputs
from hireloom.sources.tables import LISTING_SKETCHES, STAGED_SCRAPES, Warehouse
from hireloom.support.scratch import new_scratch_path


def stage_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each scrape as of its scrape date, then write and return the date-partitioned table."""
    warehouse = Warehouse.in_scratch(spark)
    build.stage_scrapes(warehouse, Inputs(spark, data_dir).table(SCRAPES))
    return warehouse.read(STAGED_SCRAPES, staging.STAGED_SCRAPE_SCHEMA).select(
        "scrape_id",
        "scrape_date",
        "job_id",
        "title",
        "company",
        "location",
        "posted_date",
        "salary_raw",
        "job_link",
        "description_full",
        "role_family",
    )


def merge_staged_postings(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Incrementally merge scrape batches into the snapshot's staging and skills tables."""
    inputs = Inputs(spark, data_dir)
    store = incremental.PostingStore(
        spark, new_scratch_path(spark, "postings"), inputs.taxonomy()
    )
    store.load_snapshot(inputs.staged())
    scrapes = staging.stage_deliveries(inputs.table(SCRAPES))
    for batch in incremental.split_by_arrival_time(scrapes, batches):
        store.merge(batch)
    return attach_skills(store.postings(), store.job_skills()).select(
        "job_id",
        "scrape_id",
        "title",
        "salary_raw",
        "posted_date",
        "role_family",
        "mentions",
    )


def upsert_current_listings(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Upsert scrape batches into a table that holds the latest state of each listing."""
    scrapes = staging.stage_deliveries(Inputs(spark, data_dir).table(SCRAPES))
    table = incremental.get_listing_table(spark, new_scratch_path(spark, "listings"))
    for batch in incremental.split_by_arrival_time(scrapes, batches):
        incremental.upsert_listings(table, batch)
    return table.read()


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of every listing with its validity period (SCD Type 2)."""
    return listings.listing_history(Inputs(spark, data_dir).scrapes())


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the job links from the snapshot and scrapes by the vacancy they advertise."""
    inputs = Inputs(spark, data_dir)
    postings = inputs.staged()
    scrapes = staging.stage_deliveries(inputs.table(SCRAPES))
    return reposts.repost_groups(postings.union(scrapes.select(*postings.columns)))


def weekly_skill_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's weekly share of listings and its growth, to identify demand trends."""
    inputs = Inputs(spark, data_dir)
    tagged = SkillMatcher(inputs.taxonomy()).tag(inputs.scrapes(), key="scrape_id")
    return demand.weekly_skill_growth(tagged)


def approx_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listings per role over the last 1, 7 and 28 days from persisted daily sketches."""
    warehouse = Warehouse.in_scratch(spark)
    daily_sketches = sketches.build_daily_listing_sketches(
        Inputs(spark, data_dir).scrapes()
    )
    warehouse.replace(LISTING_SKETCHES, daily_sketches)
    return sketches.estimate_active_listings(warehouse.read(LISTING_SKETCHES))
