"""CSV loading with schema inference: column names come from the header, types from the values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.columns import deduplicate_names
from rooftree.operators.ordering import number_rows
from rooftree.sources.csv_input import (
    BYTE_ORDER_MARK,
    NULL_MARKERS,
    cast_field,
    split_fields,
)


@dataclass(frozen=True)
class LoadedCsv:
    """A loaded CSV file. `rows` has a 1-based `row_no`, then one typed column per `header` name.

    Column names that would be ambiguous in Spark are numbered. `rejected` holds malformed lines.
    """

    header: Sequence[str]
    rows: DataFrame
    rejected: DataFrame


def load_by_header(
    spark: SparkSession, path: str, required_cols: Sequence[str] = ()
) -> LoadedCsv:
    """Load a CSV file, or a folder of part files in name order, with one record per line.

    The header is the first non-empty line with valid quoting. Empty lines and repeated headers
    are skipped. Lines with malformed quoting or the wrong field count are rejected. A column is
    inferred as `bigint` if every value is an integer, `string` if any value is non-numeric text,
    and `double` otherwise. Raises ValueError if the header is missing any of `required_cols`.
    """
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = spark.read.text(path).select(
        F.col("value").alias("line_text"), position.alias("place")
    )
    without_bom = F.regexp_replace("line_text", f"\\A{BYTE_ORDER_MARK}", "")
    parsable_df = lines.filter(
        (without_bom != "") & split_fields(without_bom).isNotNull()
    )
    header_row = (
        parsable_df.orderBy("place")
        .select(without_bom, split_fields(without_bom))
        .first()
    )
    header_line, header = header_row or ("", [])
    if missing_cols := [name for name in required_cols if name not in header]:
        raise ValueError(f"{path} lacks these columns: {', '.join(missing_cols)}")

    lines = lines.filter((F.col("line_text") != "") & (without_bom != header_line))
    fields = split_fields(F.col("line_text"))
    is_well_formed = F.array_size(fields).eqNullSafe(len(header))
    nullified_fields = F.transform(
        fields, lambda text: F.when(~text.isin(*NULL_MARKERS), text)
    )
    text_cols = [F.col("fields")[i] for i in range(len(header))]
    type_aggs = {
        f"type_{i}": F.when(
            F.bool_and(cast_field(text, "bigint").isNotNull()), "bigint"
        )
        .when(
            F.bool_or(text.isNotNull() & cast_field(text, "double").isNull()), "string"
        )
        .otherwise("double")
        for i, text in enumerate(text_cols)
    }
    records_df = lines.filter(is_well_formed).select(
        "place", nullified_fields.alias("fields")
    )
    numbered = number_rows(records_df, ["place"], "row_no", **type_aggs)
    typed_cols = [
        cast_field(text, numbered.figures[alias])
        for text, alias in zip(text_cols, type_aggs)
    ]
    names = deduplicate_names((name or "unnamed" for name in header), taken=["row_no"])
    typed_df = numbered.frame.select("row_no", *typed_cols).toDF("row_no", *names)
    return LoadedCsv(
        header, typed_df, lines.filter(~is_well_formed).select("line_text")
    )
