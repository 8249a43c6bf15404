"""Helpers for data-derived column names and for normalizing missing values to null."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

ColumnOrName = Column | str

MAX_PORTABLE_NAME_LENGTH = 64


def quoted(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Reference a column by its literal name. A `Column` is returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is finite, in a form that supports Parquet predicate pushdown."""
    # Spark orders NaN above infinity, so the upper bound excludes it too.
    return (column(value) > -math.inf) & (column(value) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Apply `finite_or_null` to every floating-point column, so null is the only missing value."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    template = "CASE WHEN abs({0}) < double('Infinity') THEN {0} END"
    return df.withColumns(
        {name: F.expr(template.format(quoted(name))) for name in float_cols}
    )


def format_number_for_name(value: ColumnOrName) -> Column:
    """Format a number for use in a column name, e.g. `3.0`, `2.5`, `10000000.0`.

    Scientific notation is used only for magnitudes below 1e-4 or at least 1e16.
    """
    number = column(value).cast("double")
    text = number.cast("string")
    fixed_point = F.regexp_replace(
        text.cast("decimal(38,21)").cast("string"), r"(?<=\d)0+$", ""
    )
    return F.when(
        (F.abs(number) >= 1e-4) & (F.abs(number) < 1e16), fixed_point
    ).otherwise(text)


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to colliding names, comparing case-insensitively as Spark does."""
    used = {name.lower() for name in taken}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}__{suffix}"
        used.add(candidate.lower())
        result.append(candidate)
    return result


def portable_name(name: str) -> str:
    """Sanitize a name to ASCII letters, digits and underscores so that any catalog accepts it."""
    ascii_name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    sanitized = re.sub(
        r"\W", "_", re.sub(r"(?<=_)-(?=\d)", "minus_", ascii_name)
    ).lower()
    if len(sanitized) <= MAX_PORTABLE_NAME_LENGTH:
        return sanitized
    return sanitized[: MAX_PORTABLE_NAME_LENGTH - 16] + sanitized[-16:]
