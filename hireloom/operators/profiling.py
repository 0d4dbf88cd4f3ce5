"""Data quality profiling of raw and staged data: missing values, duplicates, unmatched titles."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.keys import content_digest
from hireloom.functions.roles import OTHER
from hireloom.functions.text import clean_text, null_if_empty
from hireloom.operators.ranking import top_rows
from hireloom.operators.staging import (
    DETAIL_COLUMNS,
    TEXT_COLUMNS,
    assign_job_id,
    normalize_rating,
)
from hireloom.sources.tables import local_table


def raw_column_profile(
    raw: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Profile each text column of the raw table.

    Reports counts of null, blank, whitespace-normalized and clean rows, plus the distinct count
    and maximum length. The table is scanned once, and the distinct count shuffles hashes rather
    than the full text.
    """
    value, cleaned = F.col("value"), F.col("cleaned")
    is_non_empty = cleaned != ""
    conditions = {
        "null_rows": value.isNull(),
        "blank_rows": value.isNotNull() & ~is_non_empty,
        "respaced_rows": is_non_empty & (cleaned != value),
        "clean_rows": is_non_empty & (cleaned == value),
    }
    profile = (
        raw.unpivot([], list(columns), "column_name", "value")
        .withColumn("cleaned", clean_text("value"))
        .groupBy("column_name")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.count_distinct(F.when(is_non_empty, content_digest(cleaned))).alias(
                "distinct_values"
            ),
            F.max(F.length(cleaned)).cast("long").alias("max_length"),
        )
    )
    column_names = local_table(
        raw.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names.join(profile, "column_name", "left").fillna(0)


def find_duplicate_postings(raw: DataFrame) -> DataFrame:
    """Return postings with duplicate raw records, the row staging keeps and the variant count."""
    # Adding zero normalizes -0.0 to 0.0 before the cast to string.
    rating = F.coalesce((normalize_rating() + 0.0).cast("string"), F.lit(""))
    content_hash = content_digest(rating, *map(clean_text, DETAIL_COLUMNS))
    return (
        assign_job_id(raw)
        .groupBy("job_id")
        .agg(
            F.count("*").alias("records"),
            F.min("row_no").alias("kept_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count_distinct(content_hash).alias("variants"),
        )
        .filter(F.col("records") > 1)
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and its distinct ``job_id`` count as ``postings``."""
    counts = (
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("job_id").alias("postings"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def unmatched_titles(postings: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequent lowercased titles that match no role rule, with company counts."""
    return (
        postings.filter((F.col("role_family") == OTHER) & (F.col("title") != ""))
        .groupBy(F.lower("title").alias("title"))
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct(null_if_empty("company")).alias("companies"),
        )
        .transform(top_rows, [F.desc("postings"), "title"], limit)
    )
