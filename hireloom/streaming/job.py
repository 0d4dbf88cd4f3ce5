"""The base class and file sources shared by all streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hireloom.sources.exports import POSTING_FIELDS_DDL
from hireloom.sources.versioned import AppendTable, KeyedTable, VersionedTable
from hireloom.support.scratch import materialize, new_scratch_path, temporary_scratch

SCRAPE_SCHEMA = f"scrape_id bigint, scraped_at timestamp, received_at timestamp, {POSTING_FIELDS_DDL}"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MAX_FILE_AGE = "100000000d"


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``folder``.

    Restart a job with the same folder to resume from its checkpoint. Spark replays the uncommitted
    micro-batch, and every job applies micro-batches idempotently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._compacted: list[VersionedTable] = []

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless row-level transformations, which also enable source column pruning."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._run_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _append_table(
        self, name: str, schema: str, compact: bool = True
    ) -> AppendTable:
        table = AppendTable(self.spark, f"{self.folder}/{name}", schema)
        if compact:
            self._compacted.append(table)
        return table

    def _keyed_table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        table = KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)
        self._compacted.append(table)
        return table

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        try:
            with temporary_scratch(self.spark):
                self.apply(batch.persist(), batch_id)
        finally:
            batch.unpersist()
        for table in self._compacted:
            table.compact_if_due()


def _create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of modification time."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE)


def watch_scrapes(
    spark: SparkSession, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream scrape records from a folder of Parquet files."""
    return _create_file_stream_reader(spark, SCRAPE_SCHEMA, files_per_batch).parquet(
        folder
    )


def watch_exports(
    spark: SparkSession, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream new files from a folder as binary records. Files must be added atomically."""
    reader = _create_file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    return reader.load(folder, "binaryFile", recursiveFileLookup=True)


def replay_scrapes(spark: SparkSession, path: str, batches: int = 3) -> DataFrame:
    """Replay a table of scrapes as a stream of about ``batches`` micro-batches, for backfills.

    A table with enough files is streamed in place. Otherwise it is first range-partitioned by
    arrival time into a scratch copy.
    """
    scrapes = spark.read.schema(SCRAPE_SCHEMA).parquet(path)
    if len(scrapes.inputFiles()) < batches:
        path = new_scratch_path(spark, "arrivals")
        num_partitions = batches * spark.sparkContext.defaultParallelism
        scrapes = materialize(
            scrapes.repartitionByRange(num_partitions, "received_at"), path
        )
    return watch_scrapes(
        spark, path, max(math.ceil(len(scrapes.inputFiles()) / batches), 1)
    )
