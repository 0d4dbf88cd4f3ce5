"""Approximate aggregations using mergeable sketches, where exact counts need a large shuffle."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.text import null_if_empty
from hireloom.operators.filters import ALL
from hireloom.operators.listings import filter_listing_scrapes
from hireloom.operators.skills import each_skill
from hireloom.operators.terms import explode_terms, with_terms

# HyperLogLog sketches of 2^14 registers: about 8 KB, with a standard error below 1%.
HLL_PRECISION = 14

# With this many counters, the error in a term's count is at most about 0.02% of all occurrences.
MAX_TRACKED_TERMS = 10_000


def estimate_skill_reach(tagged: DataFrame) -> DataFrame:
    """Count postings and estimate distinct companies and locations per skill and role.

    The result includes a rollup across roles, with ``role_family`` set to ``all``.
    """
    source_columns = {"companies": "company", "locations": "location"}
    role_sketches = (
        each_skill(tagged, "role_family", *source_columns.values())
        .groupBy("skill", "role_family")
        .agg(
            F.count("*").alias("postings"),
            *(
                F.hll_sketch_agg(null_if_empty(column), HLL_PRECISION).alias(name)
                for name, column in source_columns.items()
            ),
        )
    )
    return (
        role_sketches.withColumn(
            "role_family", F.explode(F.array("role_family", F.lit(ALL)))
        )
        .groupBy("skill", "role_family")
        .agg(
            F.sum("postings").alias("postings"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in source_columns
            ),
        )
    )


def build_daily_listing_sketches(scrapes: DataFrame) -> DataFrame:
    """Count listing ``scrapes`` and build an HLL ``sketch`` of their links per day and role."""
    return (
        filter_listing_scrapes(scrapes)
        .groupBy("scrape_date", "role_family")
        .agg(
            F.count("*").alias("scrapes"),
            F.hll_sketch_agg("job_link", HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_active_listings(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate the distinct listings in each rolling window by merging the daily sketches."""
    role_window = Window.partitionBy("role_family").orderBy(F.unix_date("scrape_date"))
    estimates = {
        f"listings_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(role_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return sketches.withColumns(estimates).drop("sketch")


def estimate_frequent_terms(
    postings: DataFrame, stop_words: Collection[str], min_share: float = 0.0015
) -> DataFrame:
    """Return the terms estimated to make up at least ``min_share`` of a role's term occurrences.

    Each task keeps one frequent-items sketch per role, so the long tail of rare terms is never
    shuffled. With the default threshold, every term above 0.2% is returned and none below 0.1%.
    """
    top_k = min(MAX_TRACKED_TERMS, int(2 / min_share))
    top_terms = F.call_function(
        "approx_top_k", "term", F.lit(top_k), F.lit(MAX_TRACKED_TERMS)
    )
    return (
        explode_terms(with_terms(postings, stop_words), "role_family")
        .groupBy("role_family")
        .agg(F.count("*").alias("role_total"), top_terms.alias("frequent"))
        .select(
            "role_family",
            F.inline("frequent").alias("term", "occurrences"),
            "role_total",
        )
        .filter(F.col("occurrences") >= F.col("role_total") * min_share)
    )
