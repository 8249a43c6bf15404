"""Help for the steps that run as Python inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
SLICE_BYTES = 1 << 20


def iter_row_slices(
    columns: Sequence[pa.Array], n_bytes: int = SLICE_BYTES
) -> Iterator[list[tuple]]:
    """Turn Arrow columns into Python rows, about `n_bytes` at a time."""
    n_rows = len(columns[0])
    n_slices = 1 + sum(column.nbytes for column in columns) // n_bytes
    step = 1 + n_rows // n_slices
    for start in range(0, n_rows, step):
        yield list(zip(*(column.slice(start, step).to_pylist() for column in columns)))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Go through the rows of a partition."""
    for batch in batches:
        for rows in iter_row_slices(batch.columns):
            yield from rows


def apply_per_row(
    function: Callable[..., Any], returns: str, *arguments: Column
) -> Column:
    """Apply a function to every row, with Arrow transfer and little in memory at a time."""
    result_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_row_slices(batch.flatten()):
                yield pa.array(list(starmap(function, rows)), result_type)

    named = [
        argument.alias(f"argument_{number}")
        for number, argument in enumerate(arguments)
    ]
    return F.arrow_udf(apply, returns)(F.struct(*named))


def arrow_schema(ddl: str) -> pa.Schema:
    """Translate a schema. This needs the session, so it is done before the tasks start."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Turn Python rows, or none, into a batch."""
    columns = [
        pa.array([row[n] for row in rows], field.type) for n, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Mark the places where a run of equal values begins."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for values in columns:
        marks[1:] |= values[1:] != values[:-1]
    return marks


def covered_spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge the windows at ascending `starts` into the maximal spans that they cover."""
    if not len(starts):
        return []
    gaps = np.diff(starts) > width
    firsts = starts[np.append(True, gaps)]
    lasts = starts[np.append(gaps, True)]
    return list(zip(firsts.tolist(), (lasts + width).tolist()))


def outside_spans(data: Sequence, spans: Iterable[tuple[int, int]]) -> list:
    """List the stretches of a text before, between and after ascending, disjoint spans."""
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return [data[start:end] for start, end in zip(edges[::2], edges[1::2])]
