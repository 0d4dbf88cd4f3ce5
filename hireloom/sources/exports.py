"""Read, validate and unpack the CSV posting exports produced by scrapers."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.sources.csv_files import OK, CsvLoad, check_files, load_columns
from hireloom.sources.csv_records import read_records, split_contents
from hireloom.support import files

# Maps each required CSV header to its column name in the raw table.
EXPORT_COLUMNS = {
    "Title": "title",
    "Company": "company",
    "Location": "location",
    "Rating": "rating",
    "Date": "date_text",
    "Salary": "salary",
    "Description": "description",
    "Links": "links",
    "Descriptions": "descriptions",
}

POSTING_FIELDS_DDL = (
    "title string, company string, location string, rating double, date_text string, "
    "salary string, description string, links string, descriptions string"
)
RAW_SCHEMA = f"file_id bigint, record_no bigint, {POSTING_FIELDS_DDL}, file string"
REJECTED_SCHEMA = "file_id bigint, status string, missing string, file string"

_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"
)
_FILENAME_ID_PATTERN = r"[/_](-?[0-9]+)\.(?i:csv)\z"
_PARTITION_ID_PATTERN = r"/file_id=(-?[0-9]+)/[^/]*\z"


def _parse_finite_double(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def read_exports(spark: SparkSession, path: str) -> CsvLoad:
    """Read a single export, or all files under a folder, using :func:`load_exports`."""
    return load_exports(read_records(spark, path))


def load_exports(records: DataFrame) -> CsvLoad:
    """Load the CSV records of all valid exports as postings conforming to ``RAW_SCHEMA``.

    ``file_id`` is parsed from the partition directory (``file_id=17``) or the file name suffix
    (``postings_17.csv``). It defines the file order; files without one are ordered by ``file`` path.
    """
    result = load_columns(records, list(EXPORT_COLUMNS))
    ids = (
        F.regexp_extract("file", p, 1)
        for p in (_PARTITION_ID_PATTERN, _FILENAME_ID_PATTERN)
    )
    file_id = F.coalesce(*(id_text.try_cast("long") for id_text in ids))
    rows = (
        result.rows.withColumnsRenamed(EXPORT_COLUMNS)
        .withColumns(
            {"file_id": file_id, "rating": _parse_finite_double(F.col("rating"))}
        )
        .to(StructType.fromDDL(RAW_SCHEMA))
    )
    return CsvLoad(rows, result.verdicts.withColumn("file_id", file_id))


def get_rejected_files(result: CsvLoad) -> DataFrame:
    """Return the files rejected by :func:`load_exports`, conforming to ``REJECTED_SCHEMA``."""
    return result.verdicts.filter(F.col("status") != OK).to(
        StructType.fromDDL(REJECTED_SCHEMA)
    )


def validate_exports(archive: DataFrame) -> DataFrame:
    """Run load-time validation on each archived export's ``content`` and return the results."""
    contents = archive.select(F.col("file_id").alias("file"), "content")
    validation_results = check_files(split_contents(contents), list(EXPORT_COLUMNS))
    return validation_results.withColumnRenamed("file", "file_id")


def _write_with_arrow(contents: DataFrame, uri: str) -> int:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.attempt-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"], batch["content"], strict=True
            ):
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/postings_{file_id}.csv")
            yield batch.select(["file_id"])

    return contents.mapInArrow(write_partition, "file_id bigint").count()


def unpack_exports(archive: DataFrame, folder: str) -> int:
    """Write each archived ``content`` to a CSV file keyed by ``file_id``; return the file count.

    Executors write each file atomically. On a local or mounted file system, files are named like
    ``postings_17.csv``. On other storage, Spark's writer puts each in a partition directory such as
    ``file_id=17``, which is slower to list but does not require separate credentials.
    """
    contents = archive.select("file_id", "content")
    uri = files.make_folder(archive.sparkSession, folder)
    if uri.startswith("file:"):
        return _write_with_arrow(contents, uri)
    contents.write.mode("append").partitionBy("file_id").text(folder)
    return contents.count()
