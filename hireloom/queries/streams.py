"""Queries that run the streaming jobs over all available data in several micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.keys import KEY_COLUMNS, job_id
from hireloom.functions.text import clean_text
from hireloom.queries.inputs import BATCHES, EXPORT_ARCHIVE, Inputs
from hireloom.sources.exports import unpack_exports
from hireloom.streaming import monitors, postings
from hireloom.streaming.job import StreamJob, watch_exports
from hireloom.support.scratch import new_scratch_path


def _run_scrape_stream_job(
    inputs: Inputs, job: type[StreamJob], *settings: object
) -> DataFrame:
    folder = new_scratch_path(inputs.spark, "stream")
    return job(inputs.spark, folder, *settings).catch_up(inputs.scrape_stream())


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export from a watched folder exactly once, rejecting invalid files."""
    src_dir = new_scratch_path(spark, "exports")
    file_count = unpack_exports(Inputs(spark, data_dir).table(EXPORT_ARCHIVE), src_dir)
    stream = watch_exports(spark, src_dir, max(math.ceil(file_count / BATCHES), 1))
    raw = postings.IngestFiles(
        spark, new_scratch_path(spark, "stream"), src_dir
    ).catch_up(stream)
    job_id_col = job_id(*map(clean_text, KEY_COLUMNS)).alias("job_id")
    return raw.select("file_id", "record_no", job_id_col, "title", "rating", "links")


def stream_stage_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and deduplicate the scrape stream, keeping the earliest scrape of each posting."""
    return _run_scrape_stream_job(
        Inputs(spark, data_dir), postings.StagePostings
    ).select(
        "job_id",
        "scrape_id",
        "title",
        "company",
        "location",
        "salary_raw",
        "job_link",
        "posted_date",
        "role_family",
    )


def stream_listing_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each listing's current skills, retracting any that an edit removed."""
    inputs = Inputs(spark, data_dir)
    return _run_scrape_stream_job(inputs, postings.ListingSkills, inputs.taxonomy())


def stream_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily demand counts per skill, separating out scrapes more than two days late."""
    inputs = Inputs(spark, data_dir)
    return _run_scrape_stream_job(inputs, monitors.SkillTrend, inputs.taxonomy())


def stream_window_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten skills by demand per role over a seven-day sliding window."""
    inputs = Inputs(spark, data_dir)
    return _run_scrape_stream_job(inputs, monitors.WindowTopSkills, inputs.taxonomy())


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize listings to track time online; a gap of over a week starts a new session."""
    return _run_scrape_stream_job(Inputs(spark, data_dir), monitors.ListingSpells)


def stream_scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed health metrics: duplicate deliveries, late rows and missing fields."""
    return _run_scrape_stream_job(Inputs(spark, data_dir), monitors.ScrapeHealth)
