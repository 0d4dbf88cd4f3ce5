"""Parse dollar amounts and pay periods from free-text salaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of pay periods in a full-time year.
PERIODS_PER_YEAR = {"hour": 2080, "day": 260, "week": 52, "month": 12, "year": 1}

_AMOUNT_PATTERN = r"\$([0-9][0-9,]*(?:\.[0-9]+)?k?)"


def _parse_dollar_amount(amount: Column) -> Column:
    return F.translate(amount, ",k", "").cast("double") * F.when(
        amount.endswith("k"), 1000
    ).otherwise(1)


def extract_dollar_amounts(salary: Column | str) -> Column:
    """Extract all amounts such as ``$55``, ``$90,000`` or ``$98.5K`` as an array of doubles."""
    return F.transform(
        F.regexp_extract_all(F.lower(salary), F.lit(_AMOUNT_PATTERN), 1),
        _parse_dollar_amount,
    )


def pay_period(salary: Column | str) -> Column:
    """Return the lowercased last word of a cleaned salary string, which is its pay period if any."""
    return F.substring_index(F.lower(salary), " ", -1)


def periods_per_year(period: Column) -> Column:
    """Return the annualization factor for a pay period, or null if the period is unknown."""
    return F.coalesce(
        *(F.when(period == name, count) for name, count in PERIODS_PER_YEAR.items())
    )


def has_parsable_pay(salary_col: str) -> Column:
    """Check whether a cleaned salary string has both a dollar amount and a known pay period."""
    return F.col(salary_col).rlike(_AMOUNT_PATTERN) & pay_period(salary_col).isin(
        list(PERIODS_PER_YEAR)
    )
