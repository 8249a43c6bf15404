"""CSV exports that can be read back without loss."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftree.functions.columns import nullify_non_finite
from rooftree.sources.folders import list_entry_names

# Standard CSV: quotes are escaped by doubling; backslashes and surrounding spaces are preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Limit file size: multiline CSV is not splittable, so each file is read by a single task.
MAX_ROWS_PER_FILE = 2_000_000

_EXPORT_ENTRY_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS)(\.crc)?|_temporary")


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write `<folder>/<name>.csv`, overwriting any previous export, and return the path.

    The export is a folder of part files, each with a header, and is complete once it contains a
    `_SUCCESS` file. Nulls, NaN, infinities and empty strings are all written as empty fields.
    Raises FileExistsError without writing if the path contains anything other than an export.
    """
    path = f"{folder}/{name}.csv"
    if not all(
        map(_EXPORT_ENTRY_PATTERN.fullmatch, list_entry_names(df.sparkSession, path))
    ):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    writer = nullify_non_finite(df).write.options(**CSV_OPTIONS, emptyValue="")
    writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).mode("overwrite").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a `write_csv` export, failing on any record that does not match the schema."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.schema(schema).csv(path)
