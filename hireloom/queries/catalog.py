"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hireloom.queries import (
    dashboard,
    demand,
    labels,
    model,
    pay,
    scrapes,
    streams,
    text,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: function
        for module in (
            warehouse,
            dashboard,
            demand,
            pay,
            text,
            labels,
            model,
            scrapes,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
