"""Test helpers for comparing results and inspecting query plans."""

import contextlib
import io
import math

import duckdb
import numpy as np
import pandas as pd

from tests.handmade import SCHEMAS


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    cursor = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [name for name, *_ in cursor.description]
    assert_same_rows(df.collect(), cursor.fetchall())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert _is_close(left, right, tolerance), f"{left} != {right}"


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _is_close(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def assert_plausible_prices(predictions, train, test, min_correlation):
    """Assert that predictions cover all test listings and correlate with location and title means."""
    assert (
        sorted(predictions["id"]) == sorted(test["id"])
        and np.isfinite(predictions["price"]).all()
    )
    assert math.isclose(predictions["price"].mean(), train["price"].mean(), rel_tol=0.1)
    feature_cols = ["loc", "title", "bedroom", "bathroom", "parking_space"]
    joined = test.drop_duplicates("id", keep=False)[["id", *feature_cols]].merge(
        predictions, on="id"
    )
    assert joined.groupby(feature_cols, dropna=False)["price"].nunique().max() == 1
    loc_means, title_means = (
        joined[key].map(train.groupby(key)["price"].mean()) for key in feature_cols[:2]
    )
    assert joined["price"].corr(loc_means * title_means) >= min_correlation


def read_export(export_dir):
    parts = [
        pd.read_csv(path, float_precision="round_trip")
        for path in export_dir.glob("part-*")
    ]
    return pd.concat(part for part in parts if len(part))


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
