"""Normalize free-text salaries to annual pay and compute pay statistics by role and skill."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.salary import (
    extract_dollar_amounts,
    pay_period,
    periods_per_year,
    has_parsable_pay,
)
from hireloom.operators.filters import ALL
from hireloom.operators.ranking import exact_median
from hireloom.operators.skills import ALL_SKILLS_KEY, explode_skills_with_total

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def with_annual_pay(postings: DataFrame) -> DataFrame:
    """Add ``pay_period``, ``annual_low``, ``annual_high`` and their mean, ``annual_pay``.

    The amounts are null unless ``salary_raw`` has a dollar amount and ends in a known pay period.
    """
    annualization_factor = periods_per_year(F.col("pay_period"))
    return (
        postings.withColumns(
            {
                "amounts": extract_dollar_amounts("salary_raw"),
                "pay_period": pay_period("salary_raw"),
            }
        )
        .withColumn("annual_low", F.array_min("amounts") * annualization_factor)
        .withColumn("annual_high", F.array_max("amounts") * annualization_factor)
        .withColumn("annual_pay", (F.col("annual_low") + F.col("annual_high")) / 2)
        .drop("amounts")
    )


def annual_salaries(postings: DataFrame) -> DataFrame:
    """Filter to postings with a parsable salary and add the :func:`with_annual_pay` columns."""
    return with_annual_pay(postings.filter(has_parsable_pay("salary_raw")))


def salary_by_skill(tagged: DataFrame) -> DataFrame:
    """Compute the exact median pay per role and skill, and its ratio to the role's median."""
    skill_pay = explode_skills_with_total(
        annual_salaries(tagged), "role_family", "annual_pay"
    )
    role_median = F.when(F.col("skill") == ALL_SKILLS_KEY, F.col("median_pay"))
    return (
        exact_median(skill_pay, ["role_family", "skill"], "annual_pay")
        .withColumnsRenamed({"total": "postings", "median": "median_pay"})
        .withColumn(
            "role_median_pay",
            F.max(role_median).over(Window.partitionBy("role_family")),
        )
        .withColumn("pay_ratio", F.try_divide("median_pay", "role_median_pay"))
        .filter(F.col("skill") != ALL_SKILLS_KEY)
    )


def estimate_salary_quantiles(
    postings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate pay percentiles per role and for ``all``, using a mergeable sketch to avoid a sort."""
    group_key = F.explode(F.array("role_family", F.lit(ALL))).alias("role_family")
    quantiles = F.percentile_approx(
        "annual_pay", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    return (
        annual_salaries(postings)
        .select(group_key, "annual_pay")
        .groupBy("role_family")
        .agg(
            F.count("*").alias("postings"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("bands"),
        )
        .select("role_family", "postings", F.explode("bands").alias("percent", "pay"))
        .select("role_family", "percent", "postings", "pay")
    )
