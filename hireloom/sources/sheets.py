"""Read and write label sheets: CSV files in which annotators assign a role to each posting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.errors import InputError
from hireloom.sources.csv_files import OK, export_csv, load_columns
from hireloom.sources.csv_records import list_files, read_records
from hireloom.support import files
from hireloom.support.scratch import materialize

LABEL_COLUMN = "role_family_label"
SHEET_COLUMNS = ("posting_id", "title", "location", "description", LABEL_COLUMN)


def _has_manual_edits(spark: SparkSession, path: str) -> bool:
    if not files.is_complete(spark, path):
        return False
    is_newer = F.unix_millis("modificationTime") > files.completed_at(spark, path)
    return not list_files(spark, path).filter(is_newer).isEmpty()


def write_sheet(sheet: DataFrame, path: str) -> None:
    """Create or overwrite a label sheet as CSV with a header; raise if it has manual edits."""
    if _has_manual_edits(sheet.sparkSession, path):
        raise InputError(
            f"Will not replace {path}: it was edited by hand, so move it away first"
        )
    export_csv(sheet.select(*SHEET_COLUMNS), path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a label sheet from a CSV file or folder, including one edited in a spreadsheet.

    All columns are read as strings to preserve IDs such as ``1234567890123e45``. Only the ID and
    label columns are required. An invalid file raises an error, because skipping it would silently
    drop labels. The result is materialized so the sheet can be written back to the same path.
    """
    result = load_columns(
        read_records(spark, path), SHEET_COLUMNS, required=("posting_id", LABEL_COLUMN)
    )
    invalid_file = result.verdicts.filter(F.col("status") != OK).first()
    if invalid_file:
        reason = f"{invalid_file.status} {invalid_file.missing}".strip()
        raise InputError(f"Cannot read the label sheet {invalid_file.file}: {reason}")
    return materialize(result.rows.select(*SHEET_COLUMNS))
