"""Skill demand by role, location, employer and time.

``tagged`` inputs are staged rows with a ``skills`` array, from ``SkillMatcher.tag`` or
``attach_skills``. Window functions run over aggregated rows, so partition size is bounded by the
number of skills or dates rather than the number of postings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.text import null_if_empty
from hireloom.operators.filters import ALL
from hireloom.operators.listings import filter_listing_scrapes
from hireloom.operators.ranking import top_rows
from hireloom.operators.skills import (
    ALL_SKILLS_KEY,
    each_skill,
    explode_skills_with_total,
)
from hireloom.support.scratch import materialize

CUBE_DIMENSIONS = ("role_family", "work_mode", "category")


def _group_total(count_column: str, *group_columns: str) -> Column:
    """Return the group's overall count, taken from its ``ALL_SKILLS_KEY`` row."""
    total = F.when(F.col("skill") == ALL_SKILLS_KEY, F.col(count_column))
    return F.max(total).over(Window.partitionBy(*group_columns))


def _count_postings_per_skill(tagged: DataFrame, group_column: str) -> DataFrame:
    exploded = explode_skills_with_total(tagged, group_column)
    return exploded.groupBy(group_column, "skill").agg(F.count("*").alias("postings"))


def _drop_total_rows(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("skill") != ALL_SKILLS_KEY)


def skill_coverage_by_role(tagged: DataFrame) -> DataFrame:
    """Count postings and empty descriptions by role and number of skills."""
    return (
        tagged.groupBy("role_family", F.size("skills").alias("skill_count"))
        .agg(
            F.count("*").alias("postings"),
            F.count_if(F.col("description_full") == "").alias("empty_descriptions"),
        )
        .withColumn(
            "share",
            F.col("postings")
            / F.sum("postings").over(Window.partitionBy("role_family")),
        )
    )


def skill_lift_by_role(tagged: DataFrame) -> DataFrame:
    """Compute each skill's ``share`` of a role's postings and ``lift`` over its market share."""
    return (
        _count_postings_per_skill(tagged, "role_family")
        .withColumn("market", F.sum("postings").over(Window.partitionBy("skill")))
        .withColumn(
            "share", F.col("postings") / _group_total("postings", "role_family")
        )
        .withColumn(
            "lift",
            F.col("share") / (F.col("market") / _group_total("market", "role_family")),
        )
        .transform(_drop_total_rows)
        .drop("market")
    )


def top_skills_by_location(tagged: DataFrame, limit: int = 10) -> DataFrame:
    """Return each location's top skills by posting count, with their share of its postings."""
    return (
        _count_postings_per_skill(tagged, "location")
        .withColumn("share", F.col("postings") / _group_total("postings", "location"))
        .transform(_drop_total_rows)
        .transform(top_rows, [F.desc("postings"), "skill"], limit, ["location"])
    )


def rolling_skill_share(tagged: DataFrame) -> DataFrame:
    """Compute every skill's rolling 7-day share on every posting date, including zero counts."""
    has_date = F.col("posted_date").isNotNull()
    daily = materialize(
        _count_postings_per_skill(tagged.filter(has_date), "posted_date")
    )
    all_skills = _drop_total_rows(daily).agg(F.collect_set("skill")).scalar()
    date_skill_grid = (
        daily.filter(F.col("skill") == ALL_SKILLS_KEY)
        .select(
            "posted_date",
            F.col("postings").alias("all_postings"),
            all_skills.alias("skills"),
        )
        .transform(each_skill, "posted_date", "all_postings")
    )
    window_7d = (
        Window.partitionBy("skill")
        .orderBy(F.unix_date("posted_date"))
        .rangeBetween(-6, 0)
    )
    return (
        date_skill_grid.join(daily, ["skill", "posted_date"], "left")
        .fillna(0, "postings")
        .withColumn("postings_7d", F.sum("postings").over(window_7d))
        .withColumn("all_postings_7d", F.sum("all_postings").over(window_7d))
        .withColumn("share_7d", F.col("postings_7d") / F.col("all_postings_7d"))
        .drop("all_postings")
    )


def weekly_skill_growth(tagged_scrapes: DataFrame) -> DataFrame:
    """Compute each skill's share of the listings scraped per week and its week-over-week ratio."""
    week_start = F.date_sub("scrape_date", F.weekday("scrape_date")).alias("week")
    previous_week = (
        Window.partitionBy("skill").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    return (
        explode_skills_with_total(
            filter_listing_scrapes(tagged_scrapes), week_start, "job_link"
        )
        .groupBy("week", "skill")
        .agg(F.count_distinct("job_link").alias("listings"))
        .withColumn("share", F.col("listings") / _group_total("listings", "week"))
        .transform(_drop_total_rows)
        .withColumn("growth", F.col("share") / F.max("share").over(previous_week))
    )


def _work_mode() -> Column:
    location = F.lower("location")
    return (
        F.when(location.contains("hybrid"), "hybrid")
        .when(location.contains("remote"), "remote")
        .when(location == "", "unknown")
        .otherwise("onsite")
    )


def _build_cube(df: DataFrame, *measures: Column) -> DataFrame:
    totals = df.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"), *measures
    )
    return totals.fillna(ALL, CUBE_DIMENSIONS)


def demand_cube(mentions: DataFrame) -> DataFrame:
    """Build a cube of mentions and exact distinct counts by role, work mode and category.

    ``mentions`` must include the posting's ``role_family``, ``location`` and ``company``. Each
    distinct count is pre-aggregated to its own grain, so the cube expands aggregates rather than
    individual mentions.
    """
    facts = materialize(
        mentions.withColumn("work_mode", _work_mode()).select(
            *CUBE_DIMENSIONS,
            "job_id",
            "skill",
            null_if_empty("company").alias("company")
        )
    )
    skills = _build_cube(
        facts.groupBy(*CUBE_DIMENSIONS, "skill").count(),
        F.sum("count").alias("mentions"),
        F.count_distinct("skill").alias("skills"),
    )
    companies = _build_cube(
        facts.select(*CUBE_DIMENSIONS, "company").distinct(),
        F.count_distinct("company").alias("companies"),
    )
    # A posting has one role and work mode but can span categories. To avoid double counting,
    # totals across categories count it under its first category only.
    posting_counts = (
        facts.groupBy("job_id", "role_family", "work_mode")
        .agg(F.collect_set("category").alias("categories"))
        .select(
            "role_family",
            "work_mode",
            F.posexplode("categories").alias("nth", "category"),
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("within"), F.count_if(F.col("nth") == 0).alias("across")
        )
    )
    postings = _build_cube(
        posting_counts,
        F.when(F.grouping("category") == 1, F.sum("across"))
        .otherwise(F.sum("within"))
        .alias("postings"),
    )
    join_keys = ["level", *CUBE_DIMENSIONS]
    measures = skills.join(companies, join_keys).join(postings, join_keys)
    return measures.select(*join_keys, "mentions", "postings", "companies", "skills")


def _top_values_per_company(
    df: DataFrame, column: str, limit: int, alias: str
) -> DataFrame:
    """Concatenate each company's most frequent values, breaking ties in code point order."""
    counts = df.groupBy("company", column).count()
    top_values = top_rows(counts, [F.desc("count"), column], limit, ["company"])
    ranked = F.sort_array(F.collect_list(F.struct("place", column)))[column]
    return top_values.groupBy("company").agg(F.array_join(ranked, ", ").alias(alias))


def company_hiring_profile(tagged: DataFrame, max_skills: int = 3) -> DataFrame:
    """Summarize each employer's postings, locations, rating, latest date, main role and skills."""
    postings = materialize(
        tagged.filter(F.col("company") != "").select(
            "company", "location", "rating", "posted_date", "role_family", "skills"
        )
    )
    stats = postings.groupBy("company").agg(
        F.count("*").alias("postings"),
        F.count_distinct(null_if_empty("location")).alias("locations"),
        F.avg("rating").alias("mean_rating"),
        F.max("posted_date").alias("last_posted"),
    )
    roles = _top_values_per_company(postings, "role_family", 1, "main_role")
    skills = _top_values_per_company(
        each_skill(postings, "company"), "skill", max_skills, "top_skills"
    )
    return (
        stats.join(roles, "company")
        .join(skills, "company", "left")
        .fillna("", "top_skills")
    )
