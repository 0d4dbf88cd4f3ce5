"""Aggregations for the skill dashboard panels.

Panels are computed from ``counts``: DataFrames with a ``mentions`` column at the panel's grain or
finer, as returned by :func:`mention_counts`. ``by`` lists the grouping columns that identify each
view when several are computed at once.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.text import to_sorted_string
from hireloom.operators import filters
from hireloom.operators.ranking import top_rows
from hireloom.operators.skills import join_skill_mentions
from hireloom.operators.staging import coerce_dates
from hireloom.support.scratch import materialize

TOP_SKILLS = 20
TOP_SKILLS_PER_ROLE = 10
METRICS = ("jobs", "mentions", "unique_skills")


def mention_counts(mentions: DataFrame, *grain: str) -> DataFrame:
    """Count ``mentions`` grouped by the ``grain`` columns."""
    return mentions.groupBy(*grain).agg(F.count("*").alias("mentions"))


def _sum_mentions(counts: DataFrame, *grain: str) -> DataFrame:
    return counts.groupBy(*grain).agg(F.sum("mentions").alias("mentions"))


def _mention_sort_order() -> list[Column]:
    return [F.desc("mentions"), F.asc("skill")]


def distinct_roles(postings: DataFrame) -> DataFrame:
    """Return the sorted, distinct role families available as filter options."""
    return postings.select("role_family").dropna().distinct().orderBy("role_family")


def distinct_skills(mentions: DataFrame) -> DataFrame:
    """Return the sorted, distinct skills available for charting."""
    return mentions.select("skill").dropna().distinct().orderBy("skill")


def date_bounds(postings: DataFrame) -> DataFrame:
    """Return one row with the min and max posting date, both null if no posting has a date."""
    return postings.agg(
        F.min("posted_date").alias("min_date"), F.max("posted_date").alias("max_date")
    )


def view_options(
    views: DataFrame, postings: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return the options per ``filter_id``: global roles and date bounds, and the view's skills."""
    role_options = F.array_prepend(
        F.sort_array(F.collect_set("role_family")), filters.ALL
    )
    roles = postings.agg(F.array_join(role_options, ", ")).scalar()
    bounds = date_bounds(postings).select(F.struct("*")).scalar()
    skills = mentions.groupBy("filter_id").agg(
        to_sorted_string(F.collect_set("skill")).alias("skills")
    )
    return (
        views.select("filter_id", roles.alias("roles"), bounds.alias("bounds"))
        .join(skills, "filter_id", "left")
        .select(
            "filter_id",
            "roles",
            "bounds.*",
            F.coalesce("skills", F.lit("")).alias("skills"),
        )
    )


def headline_metrics(
    postings: DataFrame, counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``jobs`` (including those without skills), ``mentions`` and ``unique_skills``."""
    jobs = postings.groupBy(*by).agg(F.count("*").alias("jobs"))
    skills = _sum_mentions(counts, *by, "skill").withColumn("unique_skills", F.lit(1))
    return (
        jobs.unionByName(skills, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in METRICS))
    )


def top_skills(
    counts: DataFrame, limit: int | Column = TOP_SKILLS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most mentioned skills ranked by ``place``, breaking ties in code point order."""
    return top_rows(
        _sum_mentions(counts, *by, "skill"), _mention_sort_order(), limit, by
    )


def role_skill_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum mentions by role family and skill."""
    return _sum_mentions(counts, *by, "role_family", "skill")


def top_skills_by_role(
    counts: DataFrame, limit: int = TOP_SKILLS_PER_ROLE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most mentioned skills for each role family."""
    per_role = role_skill_counts(counts, by)
    return top_rows(per_role, _mention_sort_order(), limit, [*by, "role_family"]).drop(
        "place"
    )


def skill_trend(
    counts: DataFrame, skill: str | Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return mentions per posting date for one skill, by default the first in code point order.

    Postings without a date are excluded, and dates without mentions have no row.
    """
    requested = F.lit(skill).cast("string")
    candidates = counts.filter(requested.isNull() | (F.col("skill") == requested))
    min_skill = F.min("skill")
    selected = (
        min_skill.over(Window.partitionBy(*by))
        if by
        else candidates.agg(min_skill).scalar()
    )
    return (
        _sum_mentions(candidates, *by, "posted_date", "skill")
        .withColumn("shown", selected)
        .filter((F.col("skill") == F.col("shown")) & F.col("posted_date").isNotNull())
        .drop("shown")
    )


def _to_panel_rows(
    panel_name: str, df: DataFrame, series: Column, item_column: str
) -> DataFrame:
    return df.select(
        F.lit(panel_name).alias("panel"),
        series.alias("series"),
        F.col(item_column).cast("string").alias("item"),
        F.col("mentions").alias("amount"),
    )


def skill_dashboard(
    postings: DataFrame,
    job_skills: DataFrame,
    role: str = filters.ALL,
    location: str = "",
    date_range: tuple[date | None, date | None] = (date.min, date.max),
    top_n: int = TOP_SKILLS,
    trend_skill: str | None = None,
    literal_location: bool = True,
) -> DataFrame:
    """Build all four panels of a view as rows of ``panel``, ``series``, ``item`` and ``amount``.

    The default range covers all dates and excludes postings without a date, unless no posting has
    one. A range with a missing bound keeps them. The inputs are joined once for all panels.
    """
    postings = coerce_dates(postings)
    filtered = filters.filter_location(
        filters.filter_role(postings, role), location, literal_location
    )
    if filters.has_dates(postings):
        filtered = filters.filter_date_range(filtered, *date_range)
    mentions = join_skill_mentions(filtered, job_skills)
    counts = materialize(
        mention_counts(mentions, "role_family", "skill", "posted_date")
    )
    metrics = headline_metrics(filtered, counts).unpivot(
        [], list(METRICS), "metric", "mentions"
    )
    panels = (
        _to_panel_rows("metrics", metrics, F.lit(""), "metric"),
        _to_panel_rows("top_skills", top_skills(counts, top_n), F.lit(""), "skill"),
        _to_panel_rows(
            "trend", skill_trend(counts, trend_skill), F.col("skill"), "posted_date"
        ),
        _to_panel_rows(
            "by_role", top_skills_by_role(counts), F.col("role_family"), "skill"
        ),
    )
    return reduce(DataFrame.unionByName, panels)
