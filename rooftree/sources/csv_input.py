"""A strict CSV reader that quarantines malformed lines instead of repairing them.

Spark's CSV reader silently repairs malformed quoting and supports only one null marker, so files
are read as lines of text and validated with built-in string functions.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.columns import finite_or_null
from rooftree.operators.relational import union_with_tags
from rooftree.sources.tables import write_table
from rooftree.workspace import run_concurrently, create_local_df

# Field values treated as null, whether quoted or not.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


@dataclass(frozen=True)
class CsvSchema:
    """The declared schema of a CSV file with one record per line.

    `columns` maps names to `bigint`, `double` or `string`; the first is the required key. Lines
    that start with `header_prefix` are treated as headers, wherever they occur.
    """

    columns: Mapping[str, str]
    header_prefix: str

    def __post_init__(self) -> None:
        unsupported_types = set(self.columns.values()) - {"bigint", "double", "string"}
        if unsupported_types:
            raise ValueError(
                f"unsupported column types: {', '.join(sorted(unsupported_types))}"
            )

    def is_skipped(self, line: Column) -> Column:
        """Return a predicate that matches empty lines and headers."""
        return (line == "") | line.startswith(self.header_prefix)


def parse_lines(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Add `status`, `reason` and the typed columns to a batch or stream with `line_text`.

    Each line is accepted, skipped, or rejected with the first matching reason: `shape` for
    malformed quoting or the wrong field count, `id` for a missing or invalid key, and `number`
    for any other invalid numeric field.
    """
    names = list(schema.columns)
    text_cols = [F.col(f"_text_{i}") for i in range(len(names))]
    typed_df = _with_field_texts(lines, len(names)).withColumns(
        {
            name: cast_field(text, schema.columns[name])
            for name, text in zip(names, text_cols)
        }
    )
    is_skipped = schema.is_skipped(F.col("line_text"))
    reason = F.when(is_skipped, None).when(~F.col("_fits"), "shape")
    reason = reason.when(F.col(names[0]).isNull(), "id")
    for name, text in zip(names[1:], text_cols[1:]):
        reason = reason.when(text.isNotNull() & F.col(name).isNull(), "number")

    # The generator blocks predicate pushdown. Without it, a downstream filter on the status
    # would be pushed to the scan and would re-parse the line for every field.
    pushdown_barrier = F.inline(F.array(F.struct(reason.alias("reason"), *names)))
    status = (
        F.when(is_skipped, SKIPPED)
        .when(F.isnull("reason"), ACCEPTED)
        .otherwise(REJECTED)
    )
    return typed_df.select(*lines.columns, pushdown_barrier).withColumn(
        "status", status
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    return F.transform(_split_raw_fields(line), _unquote)


def _split_raw_fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), raw_fields
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _with_field_texts(lines: DataFrame, n_fields: int) -> DataFrame:
    """Add `_fits` and one unquoted `_text_<n>` per field, converting null markers to null."""
    fields = F.col("_fields")
    names = [f"_text_{i}" for i in range(n_fields)]
    return (
        lines.withColumn("_fields", _split_raw_fields(F.col("line_text")))
        .withColumn("_fits", F.array_size(fields).eqNullSafe(n_fields))
        .withColumns({name: _unquote(F.get(fields, i)) for i, name in enumerate(names)})
        .withColumns({name: _nullify_missing(name) for name in names})
    )


def _nullify_missing(name: str) -> Column:
    markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return F.expr(f"CASE WHEN {name} NOT IN ({markers_sql}) THEN {name} END")


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to its declared type, or return null if it is not valid for that type."""
    if data_type == "bigint":
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    if data_type == "double":
        return F.when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
        )
    return text


def infer_types(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Count each column's missing, integer, decimal and text values, and infer its type.

    Uses every well-formed line and ignores the declared types. A column is `string` if any value
    is non-numeric text, `bigint` if every value is an integer, and `double` otherwise.
    """
    names = list(schema.columns)
    records_df = _with_field_texts(
        lines.filter(~schema.is_skipped(F.col("line_text"))), len(names)
    )
    text_array = F.when(
        F.col("_fits"), F.array(*(f"_text_{i}" for i in range(len(names))))
    )
    text = F.col("text")
    value_type = (
        F.when(text.isNull(), "missing")
        .when(cast_field(text, "bigint").isNotNull(), "integer")
        .when(cast_field(text, "double").isNotNull(), "decimal")
        .otherwise("text")
    )
    fields_df = records_df.select(
        F.posexplode_outer(text_array).alias("field_no", "text")
    )
    type_counts_df = fields_df.groupBy("field_no", value_type.alias("kind")).count()
    columns_df = create_local_df(
        lines.sparkSession, enumerate(names), "field_no int, column_name string"
    )
    count_aggs = [
        F.expr(f"coalesce(sum(count) FILTER (WHERE kind = '{name}'), 0) AS n_{name}")
        for name in ("missing", "integer", "decimal", "text")
    ]
    type_sql = """CASE WHEN n_text > 0 THEN 'string'
                       WHEN n_integer > 0 AND n_missing + n_decimal = 0 THEN 'bigint'
                       ELSE 'double' END AS inferred_type"""
    counts_df = (
        columns_df.join(type_counts_df, "field_no", "left")
        .groupBy("column_name")
        .agg(*count_aggs)
    )
    return counts_df.selectExpr("*", type_sql)


def select_file_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Select one file's lines from a table of `file_name` and `line_text`."""
    return lines.filter(F.col("file_name") == file_name).drop("file_name")


def lay_out_files(lines: DataFrame, file_names: Sequence[str], folder: str) -> None:
    """Write a table of lines as text, creating one folder of part files per file name."""
    tasks = [
        partial(write_lines, select_file_lines(lines, name), f"{folder}/{name}")
        for name in file_names
    ]
    run_concurrently(lines.sparkSession, tasks)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write `line_text` as a folder of part files so that every line round-trips unchanged.

    The reader strips a byte-order mark (BOM) at the start of a part file, and any line may end up
    first. Lines that start with a BOM are therefore preceded by an empty line, skipped on load.
    """
    line = F.col("line_text")
    bom_safe_line = F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    lines.select(bom_safe_line).write.text(path)


def parse_files(
    spark: SparkSession, folder: str, schemas: Mapping[str, CsvSchema]
) -> DataFrame:
    """Parse the named files in a folder into one DataFrame with a `file_name` column.

    Each name may be a single file or a folder of part files. Large files are split across tasks.
    """
    parsed_dfs = {
        name: parse_lines(spark.read.text(f"{folder}/{name}").toDF("line_text"), schema)
        for name, schema in schemas.items()
    }
    return union_with_tags(parsed_dfs, "file_name")


def prepare_for_storage(parsed_df: DataFrame) -> DataFrame:
    """Drop skipped lines, and keep the raw text only for rejected lines."""
    rejected_text = F.when(F.col("status") == REJECTED, F.col("line_text"))
    return parsed_df.filter(F.col("status") != SKIPPED).withColumn(
        "line_text", rejected_text
    )


def write_parsed_lines(parsed_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write parsed lines to a table partitioned by status, to avoid parsing them again."""
    return write_table(
        prepare_for_storage(parsed_df), folder, name, partition_by=["status"]
    )


def filter_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows."""
    return parsed_df.filter(F.col("status") == ACCEPTED).drop(
        "line_text", "reason", "status"
    )


def quarantine(
    parsed_dfs: Mapping[str, DataFrame], keys: Sequence[str], folder: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Write the parsed files' rejected lines to a table, counting all lines in the same pass.

    Returns the written lines, and each file's `n_accepted`, `n_rejected` and `n_skipped`.
    """
    statuses = (ACCEPTED, REJECTED, SKIPPED)
    count_aggs = [
        F.count_if((F.col("file_name") == file_name) & (F.col("status") == status))
        for file_name in parsed_dfs
        for status in statuses
    ]
    observation = Observation()
    lines = union_with_tags(parsed_dfs, "file_name").observe(
        observation, F.array(*count_aggs).alias("tallies")
    )
    rejected_df = lines.filter(F.col("status") == REJECTED)
    written_df = write_table(
        rejected_df.select(*keys, "file_name", "line_text", "reason"), folder, name
    )
    file_counts = zip(
        parsed_dfs, itertools.batched(observation.get["tallies"], len(statuses))
    )
    schema = ", ".join(
        ["file_name string", *(f"n_{status} bigint" for status in statuses)]
    )
    return written_df, create_local_df(
        lines.sparkSession, [(f, *counts) for f, counts in file_counts], schema
    )
