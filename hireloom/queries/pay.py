"""Queries for advertised and estimated salaries."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.ml import pay
from hireloom.operators import salaries
from hireloom.queries.inputs import Inputs


def annual_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annualized dollar range for each posting with a parseable salary."""
    annualized = salaries.annual_salaries(Inputs(spark, data_dir).staged())
    return annualized.select(
        "job_id", "pay_period", "annual_low", "annual_high", "annual_pay"
    )


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median salary of postings that mention each skill with their role's median."""
    return salaries.salary_by_skill(Inputs(spark, data_dir).tagged())


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary quantiles per role and overall."""
    return salaries.estimate_salary_quantiles(Inputs(spark, data_dir).staged())


def estimate_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict salaries for all postings with a model trained on the advertised salaries."""
    return pay.estimate_salaries(Inputs(spark, data_dir).tagged())
