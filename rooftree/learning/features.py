"""Feature sets: fitted transformers that derive model features from a few raw columns."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rooftree.functions.columns import deduplicate_names, quoted
from rooftree.operators.relational import require_columns
from rooftree.operators.scalers import SCALERS
from rooftree.stages import Fitted
from rooftree.workspace import create_local_df

FEATURES = "features"
# Features absent from `indices` are 0. A null in `values` marks a missing value.
SPARSE_SCHEMA = "struct<indices: array<int>, values: array<double>>"


class Feature(NamedTuple):
    """A feature name and the SQL expression that computes it."""

    name: str
    sql: str


@dataclass(frozen=True)
class FeatureFamily:
    """A group of features, with SQL expressions for its dense and sparse representations."""

    width: int
    dense_sql: str
    indices_sql: str
    values_sql: str

    @classmethod
    def of_values(cls, width: int, array_sql: str) -> FeatureFamily:
        """Create a dense family from an array expression."""
        indices_sql = f"slice(sequence(0, {width}), 1, {width})"
        return cls(width, array_sql, indices_sql, array_sql)

    @classmethod
    def of_indicators(cls, width: int, index_sql: str, value_sql: str) -> FeatureFamily:
        """Create a one-hot family with `value_sql` at `index_sql`. A null index gives all zeros."""
        lambda_sql = (
            f"(zero, number) -> if(number = {index_sql}, double({value_sql}), zero)"
        )
        indices, values = (
            f"if({index_sql} IS NULL, array(), array({entry}))"
            for entry in (f"int({index_sql})", f"double({value_sql})")
        )
        return cls(
            width,
            f"transform(array_repeat(0D, {width}), {lambda_sql})",
            indices,
            values,
        )

    @property
    def is_dense(self) -> bool:
        """Whether each row stores every feature in the family, rather than at most one."""
        return self.values_sql == self.dense_sql

    def entries(
        self, offset: int, values: str, exclude: Iterable[int]
    ) -> tuple[str, str]:
        """Build SQL for sparse indices (shifted by `offset`) and `values`, omitting `exclude`."""
        dropped = {i - offset for i in exclude if offset <= i < offset + self.width}
        if self.is_dense:
            indices = drop_array_items_sql(
                f"sequence({offset}, {offset + self.width})", self.width, dropped
            )
            return indices, (
                drop_array_items_sql(values, self.width, dropped) if dropped else values
            )
        indices = f"transform({self.indices_sql}, no -> no + {offset})"
        if not dropped:
            return indices, values
        is_dropped = (
            f"get({self.indices_sql}, 0) IN ({', '.join(map(str, sorted(dropped)))})"
        )
        return (
            f"if({is_dropped}, array(), {indices})",
            f"if({is_dropped}, array(), {values})",
        )


def drop_array_items_sql(array_sql: str, size: int, exclude: Iterable[int]) -> str:
    """Build SQL for an array's first `size` items, omitting the 0-based indices in `exclude`.

    Uses `slice` because it supports Spark code generation, whereas `filter` does not.
    """
    spans = [
        (low + 2, high - low - 1)
        for low, high in pairwise([-1, *sorted(exclude), size])
    ]
    slices = [
        f"slice({array_sql}, {start}, {length})" for start, length in spans if length
    ]
    return f"concat({', '.join(slices)})" if slices else f"slice({array_sql}, 1, 0)"


class FeatureSet(Fitted):
    """An ordered list of features derived only from `input_cols`.

    A few fixed `features` come first, followed by `families` with one feature per categorical
    level. Per-level names are stored in the `level_layout` DataFrame, so their count is unbounded.
    Training and test rows share one fitted set, which keeps their features aligned. `transform`
    adds the features as a single `array<double>` column, with non-finite values replaced by null.
    """

    input_cols: Sequence[str]
    features: Sequence[Feature]
    families: Sequence[FeatureFamily] = ()
    level_layout: DataFrame | None = None

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the columns referenced by the feature expressions."""

    @property
    def width(self) -> int:
        """The total number of features."""
        return len(self.features) + sum(family.width for family in self.families)

    @property
    def names(self) -> list[str]:
        """All feature names in order, for wide-format output. Models use `layout` instead."""
        level_rows = (
            [] if self.level_layout is None else sorted(self.level_layout.collect())
        )
        return [*(name for name, _ in self.features), *(name for _, name in level_rows)]

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of each `feature` and its 0-based `position`."""
        indexed_names = enumerate(name for name, _ in self.features)
        fixed_df = create_local_df(spark, indexed_names, "position int, feature string")
        return (
            fixed_df if self.level_layout is None else fixed_df.union(self.level_layout)
        )

    def sparse(self, df: DataFrame, exclude: Sequence[int] = ()) -> DataFrame:
        """Add the features column in the `SPARSE_SCHEMA` format that models expect.

        Features at the indices in `exclude` are omitted.
        """
        families = {f"_family_{i}": family for i, family in enumerate(self._parts())}
        offsets = accumulate((family.width for family in families.values()), initial=0)
        entries = [
            families[name].entries(offset, name, exclude)
            for name, offset in zip(families, offsets)
        ]
        indices, values = (", ".join(entry[i] for entry in entries) for i in (0, 1))
        struct_sql = f"struct(concat({indices}) AS indices, concat({values}) AS values)"
        value_cols = {
            name: F.expr(family.values_sql) for name, family in families.items()
        }
        return self._with_features(df, struct_sql, **value_cols)

    def table(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        label_col: str | None = None,
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return a wide DataFrame with `keep_cols`, one column per feature, and then the label.

        `names` overrides the default feature names. Duplicate names are numbered.
        """
        label_cols = [label_col] if label_col else []
        require_columns(df, [*self.input_cols, *keep_cols, *label_cols])
        names = deduplicate_names(names or self.names, taken=[*keep_cols, *label_cols])
        families = {f"_family_{i}": family for i, family in enumerate(self.families)}
        exprs = [sql for _, sql in self.features]
        exprs += [
            f"{name}[{i}]"
            for name, family in families.items()
            for i in range(family.width)
        ]
        aliased_exprs = [f"{sql} AS {quoted(name)}" for sql, name in zip(exprs, names)]
        dense_cols = {
            name: F.expr(family.dense_sql) for name, family in families.items()
        }
        prepared_df = self.prepare(df).withColumns(dense_cols)
        return prepared_df.selectExpr(
            *map(quoted, keep_cols), *aliased_exprs, *map(quoted, label_cols)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arrays_sql = ", ".join(family.dense_sql for family in self._parts())
        return self._with_features(dataset, f"concat({arrays_sql})")

    def _parts(self) -> list[FeatureFamily]:
        values = ", ".join(f"double({sql})" for _, sql in self.features)
        finite_sql = (
            f"transform(array({values}), x -> if(abs(x) < double('Infinity'), x, NULL))"
        )
        fixed = (
            [FeatureFamily.of_values(len(self.features), finite_sql)]
            if self.features
            else []
        )
        return [*fixed, *self.families]

    def _with_features(self, df: DataFrame, sql: str, **temp_cols: Column) -> DataFrame:
        require_columns(df, self.input_cols)
        if FEATURES in df.columns:
            raise ValueError(f"the column name {FEATURES!r} is reserved")
        prepared_df = self.prepare(df).withColumns(temp_cols)
        return prepared_df.selectExpr(*map(quoted, df.columns), f"{sql} AS {FEATURES}")


def to_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector via JSON, the only conversion that stays in the JVM."""
    fields = F.lit(0).alias("type"), F.lit(size).alias("size")
    vector = F.struct(*fields, indices.alias("indices"), values.alias("values")).alias(
        "vector"
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]


@dataclass(eq=False)
class ColumnFeatures(FeatureSet):
    """A feature set that passes numeric columns through unchanged."""

    input_cols: Sequence[str]

    @property
    def features(self) -> list[Feature]:
        """One feature per input column."""
        return [Feature(name, quoted(name)) for name in self.input_cols]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame unchanged."""
        return df


@dataclass(eq=False)
class _FeatureSetWrapper(FeatureSet):
    """A feature set that delegates to `original` except where a subclass overrides it."""

    original: FeatureSet

    def __post_init__(self) -> None:
        for name in ("input_cols", "features", "families", "level_layout"):
            vars(self).setdefault(name, getattr(self.original, name))
        super().__post_init__()

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the columns required by the wrapped feature set."""
        return self.original.prepare(df)


@dataclass(eq=False)
class ScaledFeatures(_FeatureSetWrapper):
    """A feature set whose fixed features are shifted and scaled by fitted constants.

    Per-level features are left unscaled, since shifting them would make them dense.
    """

    features: Sequence[Feature]

    @classmethod
    def learn(
        cls, unscaled: FeatureSet, scaler_name: str, df: DataFrame, weight_col: str
    ) -> ScaledFeatures:
        """Fit the named scaler to the fixed features, weighting rows by `weight_col`."""
        feature_cols = {
            f"_feature_{i}": F.expr(sql) for i, (_, sql) in enumerate(unscaled.features)
        }
        features_df = unscaled.prepare(df).withColumns(feature_cols)
        model = SCALERS[scaler_name](list(feature_cols), weight_col).fit(features_df)
        scaled = [
            Feature(
                name,
                "NULL" if offset is None else f"(({sql}) - {offset!r}D) / {scale!r}D",
            )
            for (name, sql), offset, scale in zip(
                unscaled.features, model.offsets, model.spreads
            )
        ]
        return cls(unscaled, scaled)


@dataclass(eq=False)
class PrunedFeatures(_FeatureSetWrapper):
    """A feature set that excludes the features at the `dropped` indices from model input."""

    dropped: Sequence[int]

    def sparse(self, df: DataFrame, exclude: Sequence[int] = ()) -> DataFrame:
        """Add the remaining features in sparse format, preserving their original indices."""
        return self.original.sparse(df, [*self.dropped, *exclude])
