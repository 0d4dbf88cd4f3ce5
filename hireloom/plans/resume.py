"""Input fingerprinting for skipping pipeline steps whose output is up to date."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.sources.csv_records import list_files
from hireloom.support import files

log = logging.getLogger(__name__)

_BUILD_MARKER_FILE = "_BUILT_FROM"


def compute_table_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint (row count and XOR of row hashes) for detecting changed rows."""
    return "{}:{}".format(*df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())


def compute_folder_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, edited or removed."""
    listing = list_files(spark, path).select("path", "length", "modificationTime")
    return compute_table_fingerprint(listing)


def run_if_stale(
    spark: SparkSession,
    output_dir: str,
    inputs: list,
    step: Callable[[], object],
    adopt: bool = False,
) -> None:
    """Run ``step`` unless ``output_dir`` was already built from the same ``inputs``.

    ``inputs`` are fingerprints and settings. They are recorded in a marker file only after the
    step finishes, so an interrupted step is rerun. With ``adopt``, a complete output that has no
    marker file is also treated as up to date.
    """
    marker_path = f"{output_dir}/{_BUILD_MARKER_FILE}"
    current_inputs = json.dumps(inputs, default=str)
    saved_inputs = (
        files.read_text(spark, marker_path)
        if files.exists(spark, marker_path)
        else None
    )
    if files.is_complete(spark, output_dir) and (
        saved_inputs == current_inputs or (adopt and saved_inputs is None)
    ):
        log.info("%s is up to date", output_dir)
    else:
        if saved_inputs:
            files.write_text(spark, marker_path, "")
        step()
    files.write_text(spark, marker_path, current_inputs)
