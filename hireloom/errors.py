"""User-facing exceptions and validation for job inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when the input cannot produce a meaningful result."""


class IncompleteOutputError(RuntimeError):
    """Raised when a saved table or model is missing, or the job that wrote it did not finish."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Fail fast with an ``InputError`` listing all required columns missing from ``df``."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise InputError(
            f"Missing columns in {table_name}: {', '.join(missing_columns)}"
        )
