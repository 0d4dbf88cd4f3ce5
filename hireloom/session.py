"""SparkSession factories with the library's default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeatedly execute the same few hundred plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. These settings do not affect results, so any session can be used."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("hireloom").config(map=options).getOrCreate()


def local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for local mode."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # Use smaller partitions, since 1 MB of compressed text takes seconds to process.
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            # Keep pages small, since every sort and aggregation starts by zeroing a memory page.
            "spark.buffer.pageSize": "2m",
            # Listing local files on the driver is faster than launching a task per folder.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
            **(settings or {}),
        }
    )
