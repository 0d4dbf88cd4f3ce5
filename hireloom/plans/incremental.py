"""Incremental updates to stored tables from batches of staged scrapes.

Every merge is idempotent, and its result does not depend on batch boundaries or batch order.
To recover from an interruption, reapply the last batch.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators.listings import merge_listing_states, to_listing_states
from hireloom.operators.skills import (
    SkillMatcher,
    apply_mention_changes,
    diff_skill_mentions,
)
from hireloom.operators.staging import SCRAPE_ORDER, STAGED_SCHEMA
from hireloom.plans.resume import compute_folder_fingerprint
from hireloom.sources.tables import JOB_SKILLS, STAGED_POSTINGS, Warehouse
from hireloom.sources.versioned import KeyedTable
from hireloom.support.scratch import materialize, temporary_scratch
from hireloom.support.skew import keep_first, keep_last

# Warehouse subdirectory for postings merged in from scrapes.
MERGED_DIR = "merged"

# The staging schema plus each posting's source scrape columns, which are null for snapshot rows.
POSTING_SCHEMA = f"{STAGED_SCHEMA}, scrape_id bigint, scraped_at timestamp"
JOB_SKILLS_SCHEMA = "job_id string, skill string, category string"
LISTING_SCHEMA = (
    "job_link string, scrape_id bigint, title string, company string, location string, "
    "salary_raw string, role_family string, first_seen timestamp, last_seen timestamp"
)


def split_by_arrival_time(
    deliveries: DataFrame, num_batches: int
) -> Sequence[DataFrame]:
    """Split deliveries by ``received_at`` into batches of similar size, oldest first."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    if not quantiles:
        return [deliveries]
    (cutoffs,) = deliveries.agg(
        F.percentile_approx(F.unix_micros("received_at"), quantiles)
    ).first()
    after_cutoffs = [
        F.col("received_at") > F.timestamp_micros(F.lit(cutoff))
        for cutoff in cutoffs or []
    ]
    bounds = pairwise([F.lit(True), *after_cutoffs, F.lit(False)])
    return [
        deliveries.filter(after_start & ~after_end) for after_start, after_end in bounds
    ]


def select_scrapes_to_upsert(
    scrapes: DataFrame, existing: DataFrame, key: str, earliest: bool
) -> DataFrame:
    """Return the earliest or latest scrape per key, if it is new or supersedes the existing row.

    Ties keep the existing row. Only the key and scrape order columns of ``existing`` are read.
    An existing row with no source scrape sorts before all scrapes.
    """
    candidates = (keep_first if earliest else keep_last)(scrapes, key, SCRAPE_ORDER)
    existing_keys = existing.select(
        F.col(key).alias("held_key"), F.struct(*SCRAPE_ORDER).alias("held_order")
    )
    new_order = F.struct(*SCRAPE_ORDER)
    existing_order = F.col("held_order")
    keep_existing = (
        existing_order <= new_order if earliest else existing_order >= new_order
    )
    return candidates.join(
        existing_keys, (F.col(key) == F.col("held_key")) & keep_existing, "left_anti"
    )


class PostingStore:
    """Versioned staging and skills tables that stay consistent as scrapes are merged in.

    A merge writes the postings first and the skills second, under the same version. Both tables
    are read at the skills table's version, so a partially written merge is never visible.
    ``taxonomy`` is required only for writes.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, taxonomy: DataFrame | None = None
    ):
        key_columns = ["job_id"]
        self._postings = KeyedTable(
            spark, f"{base_dir}/{STAGED_POSTINGS}", POSTING_SCHEMA, key_columns
        )
        self._skills = KeyedTable(
            spark, f"{base_dir}/{JOB_SKILLS}", JOB_SKILLS_SCHEMA, key_columns
        )
        self._taxonomy = taxonomy

    @cached_property
    def _matcher(self) -> SkillMatcher:
        return SkillMatcher(self._taxonomy)

    def version(self) -> int:
        """Return the latest committed version, or -1 if nothing has been written yet."""
        return self._skills.version()

    def postings(self) -> DataFrame:
        """Return the stored postings with their source ``scrape_id`` and ``scraped_at``."""
        return self._postings.read(self._skills.version())

    def job_skills(self) -> DataFrame:
        """Return the skill mentions of the stored postings."""
        return self._skills.read()

    def load_snapshot(self, staged: DataFrame) -> None:
        """Load a snapshot's staged postings, which take precedence over any scrape."""
        null_scrape_columns = {
            "scrape_id": F.lit(None).cast("long"),
            "scraped_at": F.lit(None).cast("timestamp"),
        }
        self._store(staged.withColumns(null_scrape_columns))

    def merge(self, scrapes: DataFrame) -> None:
        """Upsert postings, replacing an existing one only when an earlier scrape of it arrives."""
        existing = self._postings.rows_for(scrapes, self._skills.version())
        self._store(
            select_scrapes_to_upsert(scrapes, existing, "job_id", earliest=True)
        )

    def retag(self) -> None:
        """Sync the stored skill mentions with the taxonomy, rewriting only affected postings."""
        next_version = self.version() + 1
        existing = self.job_skills()
        if not next_version:
            return
        changes = materialize(
            diff_skill_mentions(self.postings(), existing, self._taxonomy)
        )
        if not changes.isEmpty():
            changed_ids = changes.select("job_id").distinct()
            mentions = apply_mention_changes(
                existing.join(changed_ids, "job_id", "left_semi"), changes
            )
            self._postings.replace(next_version, self.postings().limit(0))
            self._skills.replace(next_version, mentions, remove=changed_ids)

    def _store(self, postings: DataFrame) -> None:
        next_version = self._skills.version() + 1
        upserted = self._postings.replace(next_version, postings)
        mentions = self._matcher.mentions(self._matcher.tag(upserted))
        self._skills.replace(
            next_version, mentions, remove=upserted if next_version else None
        )
        self._skills.compact_if_due()
        self._postings.compact_if_due()


class CurrentTables:
    """A read view for reports that combines a warehouse's snapshot with its merged scrapes.

    The two are stored separately, so either can be rebuilt or extended without copying the other.
    If a posting is in both, the snapshot takes precedence.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._merged = PostingStore(warehouse.spark, warehouse.path(MERGED_DIR))

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table, including merged scrapes for the staging and skills tables."""
        table = self._warehouse.read(name)
        merged_readers = {
            STAGED_POSTINGS: self._merged.postings,
            JOB_SKILLS: self._merged.job_skills,
        }
        if name not in merged_readers or self._merged.version() < 0:
            return table
        new_rows = merged_readers[name]().join(
            self._warehouse.read(STAGED_POSTINGS), "job_id", "left_anti"
        )
        return table.unionByName(new_rows.select(*table.columns))

    def fingerprint(self) -> str:
        """Return a fingerprint that changes whenever the current postings change."""
        snapshot = compute_folder_fingerprint(
            self._warehouse.spark, self._warehouse.path(STAGED_POSTINGS)
        )
        return f"{snapshot}:{self._merged.version()}"


def get_listing_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table under ``base_dir`` that holds the latest state of each listing."""
    return KeyedTable(
        spark, f"{base_dir}/current_listings", LISTING_SCHEMA, ["job_link"]
    )


def upsert_listings(table: KeyedTable, scrapes: DataFrame) -> None:
    """Upsert scrapes into the listing table, writing only the affected listings."""
    with temporary_scratch(table.spark):
        incoming = materialize(merge_listing_states(to_listing_states(scrapes)))
        existing = table.rows_for(incoming)
        table.replace(
            table.version() + 1, merge_listing_states(existing.unionByName(incoming))
        )
    table.compact_if_due()
