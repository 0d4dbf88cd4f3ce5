"""Streaming jobs that maintain exact counts: skill demand, listing sessions and feed health.

Each job persists the distinct records it has counted, so a micro-batch only adds unseen records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.dates import gap_exceeds_hours
from hireloom.operators.listings import (
    SESSION_GAP_HOURS,
    merge_sessions,
    filter_listing_scrapes,
    build_partial_sessions,
)
from hireloom.operators.ranking import top_rows
from hireloom.operators.skills import SkillMatcher, each_skill
from hireloom.operators.staging import STAGED_SCRAPE_SCHEMA, stage_deliveries
from hireloom.streaming.job import StreamJob
from hireloom.streaming.memory import BatchMemory

# A scrape is late if it is received more than this many hours after the page was scraped.
LATE_THRESHOLD_HOURS = 48


def _is_late() -> Column:
    return gap_exceeds_hours("scraped_at", "received_at", LATE_THRESHOLD_HOURS)


def _to_unit_counts(df: DataFrame, key_cols: list[str], count_col: str) -> DataFrame:
    return df.select(*key_cols, F.lit(1).cast("long").alias(count_col))


class SkillTrend(StreamJob):
    """Counts scrapes and listings per day and skill, routing late scrapes to a separate table."""

    def __init__(self, spark: SparkSession, base_dir: str, taxonomy: DataFrame):
        super().__init__(spark, base_dir)
        self._matcher = SkillMatcher(taxonomy)
        self._late = self._append_table("late_scrapes", STAGED_SCRAPE_SCHEMA)
        self._scrapes = self._append_table(
            "seen_scrapes",
            "scrape_date date, scrape_id bigint, job_link string, skills array<string>",
        )
        self._listings = self._append_table(
            "seen_listings", "scrape_date date, skill string, job_link string"
        )
        self._counts = self._keyed_table(
            "skill_trend",
            "scrape_date date, skill string, scrapes bigint, listings bigint",
            ["scrape_date", "skill"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stage_deliveries(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state = BatchMemory(batch_df, batch_id)
        state.remember_scrapes(self._late, batch_df.filter(_is_late()))
        on_time_df = state.unseen_scrapes(
            self._scrapes, filter_listing_scrapes(batch_df).filter(~_is_late())
        )
        tagged_df = self._scrapes.append(
            batch_id, self._matcher.tag(on_time_df, key="scrape_id")
        )
        skills_df = each_skill(tagged_df, "scrape_date", "job_link")
        new_listings_df = state.remember_sightings(self._listings, skills_df)
        increments_df = _to_unit_counts(
            skills_df, self._counts.key, "scrapes"
        ).unionByName(
            _to_unit_counts(new_listings_df, self._counts.key, "listings"),
            allowMissingColumns=True,
        )
        state.add_counts(self._counts, increments_df)

    def result(self) -> DataFrame:
        return self._counts.read()

    def late_scrapes(self) -> DataFrame:
        """Return the deduplicated scrapes that arrived too late to be counted."""
        return self._late.read()


class WindowTopSkills(StreamJob):
    """Ranks each role's skills by distinct listings, over sliding windows with a one-day slide."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        taxonomy: DataFrame,
        window_days: int = 7,
        limit: int = 10,
    ):
        super().__init__(spark, base_dir)
        self._matcher = SkillMatcher(taxonomy)
        self._reach = window_days - 1
        self._limit = limit
        self._sightings = self._append_table(
            "sightings",
            "scrape_date date, role_family string, skill string, job_link string",
        )
        self._counts = self._keyed_table(
            "window_counts",
            "window_start date, role_family string, skill string, listings bigint",
            ["window_start", "role_family", "skill"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_listing_scrapes(stage_deliveries(stream_df)).select(
            "scrape_id",
            "scrape_date",
            "role_family",
            "job_link",
            "title",
            "description_full",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state = BatchMemory(batch_df, batch_id)
        tagged_df = self._matcher.tag(
            batch_df.dropDuplicates(["scrape_id"]), key="scrape_id"
        )
        skills_df = each_skill(tagged_df, "scrape_date", "role_family", "job_link")
        new_df = state.remember_sightings(self._sightings, skills_df)
        history_df = state.earlier(self._sightings, "job_link", self._reach)
        increments_df = _to_unit_counts(
            self._windows_entered(new_df, history_df), self._counts.key, "listings"
        )
        state.add_counts(self._counts, increments_df, self._reach)

    def _windows_entered(self, new_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return each listing's windows that contain a new observation but no previous one."""
        group_cols = ["job_link", "role_family", "skill"]

        def collect_window_starts(is_new: bool) -> Column:
            days = F.collect_set(F.when(F.col("fresh") == is_new, F.col("scrape_date")))
            window_starts = F.transform(
                days, lambda day: F.sequence(F.date_sub(day, self._reach), day)
            )
            return F.flatten(window_starts)

        return (
            history_df.withColumn("fresh", F.lit(False))
            .unionByName(new_df.withColumn("fresh", F.lit(True)))
            .groupBy(*group_cols)
            .agg(
                F.array_except(
                    collect_window_starts(True), collect_window_starts(False)
                ).alias("entered")
            )
            .withColumn("window_start", F.explode("entered"))
        )

    def result(self) -> DataFrame:
        order_by = [F.desc("listings"), "skill"]
        return top_rows(
            self._counts.read(), order_by, self._limit, ["window_start", "role_family"]
        )


class ListingSpells(StreamJob):
    """Sessionizes each listing's scrapes into online periods; a late scrape can merge two."""

    def __init__(
        self, spark: SparkSession, base_dir: str, gap_hours: int = SESSION_GAP_HOURS
    ):
        super().__init__(spark, base_dir)
        self._gap_hours = gap_hours
        self._scrapes = self._append_table(
            "seen_scrapes",
            "scrape_date date, scrape_id bigint, scraped_at timestamp, job_link string",
        )
        self._spells = self._keyed_table(
            "listing_spells",
            "job_link string, first_seen timestamp, last_seen timestamp, scrapes bigint",
            ["job_link"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_listing_scrapes(stage_deliveries(stream_df)).select(
            *self._scrapes.columns
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = BatchMemory(batch_df, batch_id).remember_scrapes(
            self._scrapes, batch_df
        )
        if self._spells.version() < batch_id:
            sessions_df = self._spells.rows_for(new_df).unionByName(
                build_partial_sessions(new_df, self._gap_hours)
            )
            self._spells.replace(batch_id, merge_sessions(sessions_df, self._gap_hours))

    def result(self) -> DataFrame:
        return self._spells.read()


class ScrapeHealth(StreamJob):
    """Counts daily deliveries, distinct scrapes, and scrapes that are late or missing a field."""

    _FAULTS = ("late", "no_link", "no_description", "undated")

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        fault_schema = ", ".join(f"{name} bigint" for name in self._FAULTS)
        self._scrapes = self._append_table(
            "seen_scrapes", f"scrape_date date, scrape_id bigint, {fault_schema}"
        )
        self._counts = self._keyed_table(
            "scrape_health",
            f"scrape_date date, deliveries bigint, scrapes bigint, {fault_schema}",
            ["scrape_date"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        checks = (
            _is_late(),
            F.col("job_link") == "",
            F.col("description_full") == "",
            F.col("posted_date").isNull(),
        )
        fault_cols = (
            check.cast("long").alias(name)
            for name, check in zip(self._FAULTS, checks, strict=True)
        )
        return stage_deliveries(stream_df).select(
            "scrape_id", "scrape_date", *fault_cols
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state = BatchMemory(batch_df, batch_id)
        new_df = state.remember_scrapes(self._scrapes, batch_df)
        increments_df = _to_unit_counts(
            new_df, ["scrape_date", *self._FAULTS], "scrapes"
        ).unionByName(
            _to_unit_counts(batch_df, ["scrape_date"], "deliveries"),
            allowMissingColumns=True,
        )
        state.add_counts(self._counts, increments_df)

    def result(self) -> DataFrame:
        return self._counts.read()
