"""CSV ingestion and export jobs for listings."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.columns import column, deduplicate_names, portable_name
from rooftree.operators.relational import union_with_tags
from rooftree.plans.listings import (
    CATEGORICAL_COLS,
    ROOM_COUNT_COLS,
    KEY,
    LABEL,
    read_train,
)
from rooftree.sources import csv_input
from rooftree.sources.csv_by_header import LoadedCsv, load_by_header
from rooftree.sources.csv_input import CsvSchema
from rooftree.sources.csv_output import read_csv, write_csv
from rooftree.sources.tables import read_table, write_table, write_tables
from rooftree.workspace import (
    run_concurrently,
    get_job_dir,
    new_unique_dir,
    new_run_dir,
    create_local_df,
)

TRAIN_FILE = "train.csv"
TEST_FILE = "test.csv"
TEMPLATE_FILE = "sample.csv"

_LISTING_SCHEMA = {
    KEY: "bigint",
    **dict.fromkeys(CATEGORICAL_COLS, "string"),
    **dict.fromkeys(ROOM_COUNT_COLS, "double"),
}
LAYOUTS = {
    TRAIN_FILE: CsvSchema({**_LISTING_SCHEMA, LABEL: "double"}, header_prefix="ID,"),
    TEST_FILE: CsvSchema(_LISTING_SCHEMA, header_prefix="ID,"),
    TEMPLATE_FILE: CsvSchema({KEY: "bigint", LABEL: "double"}, header_prefix="ID,"),
}
# Maps each data type to the output column for unpivoted values of that type.
_VALUE_COLUMNS = {
    "bigint": "integer_value",
    "double": "number_value",
    "string": "text_value",
}
_FIELD_ROWS_SCHEMA = (
    "file_name string, row_no bigint, column_no int, column_name string, column_type string, "
    + ", ".join(f"{name} {dtype}" for dtype, name in _VALUE_COLUMNS.items())
)


def write_delivery_files(
    spark: SparkSession, data_dir: str, file_names: tuple[str, ...] = tuple(LAYOUTS)
) -> str:
    """Write the `csv_lines` table as CSV files in a new directory and return its path."""
    landing_dir = new_unique_dir(spark, "delivery")
    csv_input.lay_out_files(
        read_table(spark, data_dir, "csv_lines"), file_names, landing_dir
    )
    return landing_dir


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the three input files into typed rows and return the accepted rows.

    Results are written to the `delivery` table, with rejected lines in a separate partition.
    """
    parsed = csv_input.parse_files(
        spark, write_delivery_files(spark, data_dir), LAYOUTS
    )
    target_dir = output_dir or new_run_dir(spark, "csv_scan", data_dir)
    return csv_input.filter_accepted_rows(
        csv_input.write_parsed_lines(parsed, target_dir, "delivery")
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the input lines and write rejected lines, with their reasons, to `quarantine`.

    The `line_counts` table reports each file's accepted, rejected and skipped line counts.
    """
    lines_df = read_table(spark, data_dir, "csv_lines")
    parsed_by_file = {
        name: csv_input.parse_lines(csv_input.select_file_lines(lines_df, name), schema)
        for name, schema in LAYOUTS.items()
    }
    target_dir = output_dir or new_run_dir(spark, "csv_quarantine", data_dir)
    rejected_df, counts_df = csv_input.quarantine(
        parsed_by_file, ["line_id"], target_dir, "quarantine"
    )
    write_table(counts_df, target_dir, "line_counts")
    return rejected_df


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each input column from all of its values."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    types_by_file = {
        name: csv_input.infer_types(csv_input.select_file_lines(lines_df, name), schema)
        for name, schema in LAYOUTS.items()
    }
    return union_with_tags(types_by_file, "file_name")


def csv_load_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each input file using its header and inferred types, and return one row per field.

    A file such as `train.csv` is written to `train_csv/rows` and `train_csv/rejected`.
    """
    lines_df = read_table(spark, data_dir, "csv_lines")
    file_names = sorted(
        name for (name,) in lines_df.select("file_name").distinct().collect()
    )
    landing_dir = new_unique_dir(spark, "delivery")
    target_dir = output_dir or new_run_dir(spark, "csv_load_by_header", data_dir)

    def load_file(file_name: str, stem: str) -> DataFrame:
        path = f"{landing_dir}/{stem}.csv"
        csv_input.write_lines(
            csv_input.select_file_lines(lines_df, file_name).orderBy("line_id"), path
        )
        loaded = load_by_header(spark, path)
        tables = {"rows": loaded.rows, "rejected": loaded.rejected}
        stored = LoadedCsv(
            loaded.header, **write_tables(spark, f"{target_dir}/{stem}", tables)
        )
        return _unpivot_fields(file_name, stored)

    stems = deduplicate_names(
        portable_name(name).lstrip("_") or "unnamed" for name in file_names
    )
    unpivoted_dfs = run_concurrently(
        spark, [partial(load_file, *args) for args in zip(file_names, stems)]
    )
    return reduce(
        DataFrame.union, unpivoted_dfs, create_local_df(spark, [], _FIELD_ROWS_SCHEMA)
    )


def _unpivot_fields(file_name: str, loaded: LoadedCsv) -> DataFrame:
    if not loaded.header:
        return create_local_df(loaded.rows.sparkSession, [], _FIELD_ROWS_SCHEMA)
    fields = [
        F.struct(
            *(
                F.lit(value).alias(f"_{i}")
                for i, value in enumerate([col_no, header_name, col_type])
            ),
            *(
                (
                    column(col_name) if dtype == col_type else F.lit(None).cast(dtype)
                ).alias(dtype)
                for dtype in _VALUE_COLUMNS
            ),
        )
        for col_no, (header_name, (col_name, col_type)) in enumerate(
            zip(loaded.header, loaded.rows.dtypes[1:]), start=1
        )
    ]
    return loaded.rows.select(F.lit(file_name), "row_no", F.inline(F.array(*fields)))


def csv_sink_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training listings as `listings.csv`, and return what is read back from it."""
    train_df = read_train(spark, data_dir)
    target_dir = output_dir or get_job_dir(spark, "csv_sink_roundtrip", data_dir)
    path = write_csv(train_df, target_dir, "listings")
    return read_csv(spark, path, train_df.schema)
