"""Baseline and engineered feature sets for listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions import rowwise
from rooftree.functions.columns import (
    deduplicate_names,
    nullify_non_finite,
    portable_name,
)
from rooftree.learning.features import (
    FeatureFamily,
    Feature,
    FeatureSet,
    drop_array_items_sql,
)
from rooftree.operators.encoders import (
    OrdinalEncoder,
    RankEncoder,
    TargetEncoder,
    hot_value_sql,
)
from rooftree.operators.group_features import GroupLevelCounts, GroupMeans
from rooftree.operators.levels import Vocabulary
from rooftree.operators.lookup import LookupModel
from rooftree.plans.listings import (
    CATEGORICAL_COLS,
    ROOM_COUNT_COLS,
    DATASET,
    INPUT_COLS,
    KEY,
    LABEL,
    PAIR_COL,
    TRAIN,
    with_pair,
)
from rooftree.workspace import run_concurrently, materialize

TARGET_ENCODED_COLS = ("loc", "title", "bedroom")
ONE_HOT_COLS = ("loc", "title", "bathroom", "bedroom", "parking_space")
# Maps each grouping key to the columns whose levels are counted per group.
LEVEL_COUNT_COLS_BY_KEY = {"loc": ("title", *ROOM_COUNT_COLS), "title": ROOM_COUNT_COLS}
# Room counts below this threshold are flagged as small.
ROOM_COUNT_THRESHOLD = 3

# Features that exist regardless of which levels appear in the data.
FIXED_FEATURES = (
    *(f"{name}_target" for name in TARGET_ENCODED_COLS),
    "bathroom",
    "parking_space",
    *(f"map_loc_{name}" for name in ROOM_COUNT_COLS),
    "map_loc_sum_weighted",
    "n_loc_weighted",
    *(f"map_title_{name}" for name in ROOM_COUNT_COLS),
    "map_title_sum_weighted",
    "n_title_weighted",
    "n_unweighted",
    "pair_code",
    *(f"pair_{name}_mean" for name in ROOM_COUNT_COLS),
    *(f"{name}_check" for name in ROOM_COUNT_COLS),
    "sum_weighted",
    "mean_weighted",
    "n_log_weighted",
    "n_weighted",
)

# Fixed features pruned for low predictive value.
PRUNED_FIXED_FEATURES = (
    "bathroom",
    "parking_space",
    "map_title_bedroom",
    "map_title_bathroom",
    "map_title_parking_space",
    "pair_code",
    "pair_bedroom_mean",
    "pair_parking_space_mean",
)
# Pruning drops the indicators for these levels and for each column's null level. For parking
# spaces, it also drops the per-location counts of the same levels.
PRUNED_TITLES = (
    "Apartment",
    "Detached duplex",
    "Flat",
    "Mansion",
    "Penthouse",
    "Semi-detached duplex",
    "Terrace duplex",
    "Townhouse",
)
PRUNED_BEDROOMS = (1, 2, 3, 4, 5, 6, 7, 8, 9)
PRUNED_PARKING_SPACES = (1, 2, 3, 4, 5, 6)

FEATURE_SETS = ("baseline", "fixed", "pruned", "unpruned")


def learn_features(listings: DataFrame, feature_set: str) -> FeatureSet:
    """Fit one of the `FEATURE_SETS` on the union of training and test listings."""
    validate_feature_set(feature_set)
    if feature_set == "baseline":
        return BaselineFeatures.learn(listings.filter(F.col(DATASET) == TRAIN))
    return EngineeredFeatures.learn(
        listings, feature_set != "fixed", feature_set == "pruned"
    )


def validate_feature_set(name: str) -> None:
    """Raise `ValueError` if the feature set is unknown."""
    if name not in FEATURE_SETS:
        raise ValueError(
            f"unknown feature set {name!r}; choose one of {', '.join(FEATURE_SETS)}"
        )


def sanitize_feature_names(features: FeatureSet) -> list[str]:
    """Return unique, portable column names for writing the features to a table."""
    return deduplicate_names(
        map(portable_name, features.names), taken=[DATASET, KEY, LABEL]
    )


@dataclass(eq=False)
class BaselineFeatures(FeatureSet):
    """Ordinal-encoded location and title plus room counts, with missing values filled with 0."""

    codes: LookupModel

    input_cols = INPUT_COLS
    features = (
        *(
            Feature(name, f"coalesce(double({name}_code), 0D)")
            for name in CATEGORICAL_COLS
        ),
        *(Feature(name, f"coalesce(double({name}), 0D)") for name in ROOM_COUNT_COLS),
    )

    @classmethod
    def learn(cls, train: DataFrame) -> BaselineFeatures:
        """Fit the ordinal encoder on the training listings only."""
        return cls(OrdinalEncoder(CATEGORICAL_COLS).fit(train))

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the ordinal-encoded columns."""
        return self.codes.transform(nullify_non_finite(df))


@dataclass(eq=False)
class EngineeredFeatures(FeatureSet):
    """Ranks, group statistics, interactions, indicators and target encodings.

    Statistics are computed over both training and test listings. Only the target encodings use
    the label, so only they need refitting per fold to prevent target leakage.
    """

    statistics: LookupModel
    features: Sequence[Feature]
    families: Sequence[FeatureFamily] = ()
    level_layout: DataFrame | None = None

    input_cols = INPUT_COLS

    @classmethod
    def learn(
        cls,
        listings: DataFrame,
        include_level_features: bool = True,
        prune: bool = True,
    ) -> EngineeredFeatures:
        """Fit the feature set in a single scan of the combined training and test listings.

        Encoders are fitted on one weighted row per distinct listing. `include_level_features`
        adds the per-level features, and `prune` drops features with low predictive value.
        """
        distinct_listings = (
            nullify_non_finite(listings)
            .groupBy(*INPUT_COLS)
            .agg(
                F.count("*").alias("n_listings"),
                F.count(LABEL).alias("n_priced"),
                F.avg(LABEL).alias(LABEL),
                F.bool_or(F.col(DATASET) == TRAIN).alias("in_train"),
            )
        )
        summary = with_pair(materialize(distinct_listings).frame)
        fixed_cols = [
            name
            for name in FIXED_FEATURES
            if not (prune and name in PRUNED_FIXED_FEATURES)
        ]
        tasks = [
            (
                partial(_fit_feature_families, summary, prune, len(fixed_cols))
                if include_level_features
                else lambda: ([],)
            ),
            partial(TargetEncoder(TARGET_ENCODED_COLS, LABEL, "n_priced").fit, summary),
            partial(GroupMeans(PAIR_COL, ROOM_COUNT_COLS, "n_listings").fit, summary),
            *(
                partial(RankEncoder(key, ROOM_COUNT_COLS, "n_listings").fit, summary)
                for key in CATEGORICAL_COLS
            ),
        ]
        if "pair_code" in fixed_cols:
            tasks.append(
                partial(OrdinalEncoder([PAIR_COL]).fit, summary.filter("in_train"))
            )
        (level_models, *level_args), *models = run_concurrently(
            listings.sparkSession, tasks
        )
        features = [Feature(name, name) for name in fixed_cols]
        return cls(LookupModel.combine([*models, *level_models]), features, *level_args)

    def split(self) -> tuple[EngineeredFeatures, EngineeredFeatures]:
        """Return the fixed and per-level features as separate feature sets."""
        layout = self.level_layout.withColumn(
            "position", F.col("position") - len(self.features)
        )
        level_features = replace(self, features=(), level_layout=layout)
        return EngineeredFeatures(self.statistics, self.features), level_features

    def with_targets_from(self, df: DataFrame, weight_col: str) -> EngineeredFeatures:
        """Return a copy with the target encodings refitted on the weighted rows of `df`."""
        target_model = TargetEncoder(TARGET_ENCODED_COLS, LABEL, weight_col).fit(df)
        stale_cols = [f"{name}_target" for name in TARGET_ENCODED_COLS]
        base_lookups = [
            replace(lookup, table=lookup.table.drop(*stale_cols))
            for lookup in self.statistics.lookups
        ]
        return replace(
            self, statistics=LookupModel([*base_lookups, *target_model.lookups])
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Join the fitted lookup tables and compute the derived features."""
        df = self.statistics.transform(with_pair(nullify_non_finite(df)))
        weight_cols = [f"map_{key}_sum_weighted" for key in CATEGORICAL_COLS]
        log_products = {
            f"n_{key}_weighted": rowwise.log1p_product(rank_cols(key))
            for key in CATEGORICAL_COLS
        }
        flags = {
            f"{name}_check": rowwise.threshold_flag(name, ROOM_COUNT_THRESHOLD)
            for name in ROOM_COUNT_COLS
        }
        interactions = {
            "n_unweighted": rowwise.floor_interaction(*weight_cols, ROOM_COUNT_COLS),
            "sum_weighted": rowwise.row_sum([*weight_cols, *flags]),
            "mean_weighted": rowwise.row_mean([*weight_cols, *flags]),
            "n_log_weighted": rowwise.row_product([*log_products, *flags]),
        }
        log_interaction = rowwise.natural_log(
            rowwise.row_product(["sum_weighted", "mean_weighted"])
        )
        df = (
            with_rank_sums(df, CATEGORICAL_COLS)
            .withColumns({**log_products, **flags})
            .withColumns(interactions)
        )
        return df.withColumn("n_weighted", log_interaction)


def rank_cols(key: str) -> list[str]:
    """Return the column names of a key's ranks by total bedrooms, bathrooms and parking spaces."""
    return RankEncoder(key, ROOM_COUNT_COLS).output_cols


def fit_rank_encoder(listings: DataFrame) -> LookupModel:
    """Rank locations and titles by total room counts in a single scan of the listings."""
    totals = materialize(
        listings.groupBy(*CATEGORICAL_COLS).agg(
            *(F.sum(name).alias(name) for name in ROOM_COUNT_COLS)
        )
    )
    tasks = [
        partial(RankEncoder(key, ROOM_COUNT_COLS).fit, totals.frame)
        for key in CATEGORICAL_COLS
    ]
    return LookupModel.combine(run_concurrently(listings.sparkSession, tasks))


def with_rank_sums(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `map_<key>_sum_weighted` for each key: the sum of its ranks, or 0 if all are null."""
    rank_sums = {
        f"map_{key}_sum_weighted": rowwise.row_sum(rank_cols(key)) for key in keys
    }
    return ranked_df.withColumns(rank_sums)


def list_level_features(vocabulary: Vocabulary) -> DataFrame:
    """List the per-level features and flag those retained after pruning.

    `family` is `indicator` for one-hot features, or `<key>_sum` for level counts grouped by a key.
    """
    column_name = F.col("column_name")
    text_level = F.col("text_level")
    number_level = F.col("number_level")
    count_families = [
        F.when(column_name.isin(*cols), f"{key}_sum")
        for key, cols in LEVEL_COUNT_COLS_BY_KEY.items()
    ]
    families = F.explode(F.array_compact(F.array(F.lit("indicator"), *count_families)))
    is_indicator = F.col("family") == "indicator"
    is_pruned_level = (
        F.when(is_indicator & (column_name == "title"), text_level.isin(*PRUNED_TITLES))
        .when(
            is_indicator & (column_name == "bedroom"),
            number_level.isin(*PRUNED_BEDROOMS),
        )
        .when(
            F.col("family").isin("indicator", "loc_sum")
            & (column_name == "parking_space"),
            number_level.isin(*PRUNED_PARKING_SPACES),
        )
        .otherwise(False)
    )
    return (
        vocabulary.describe()
        .withColumn("family", families)
        .select(
            "family",
            "column_name",
            F.col("level_no").cast("int"),
            F.concat_ws("_", "indicator", F.when(~is_indicator, F.col("family"))).alias(
                "feature"
            ),
            # `isin` returns null for the null level of a pruned family, so it is pruned too.
            is_pruned_level.eqNullSafe(False).alias("kept"),
        )
    )


def _fit_feature_families(
    summary: DataFrame, prune: bool, start: int
) -> tuple[list[LookupModel], list[FeatureFamily], DataFrame]:
    """Return the per-level lookup models, feature families and layout, indexed from `start`."""
    vocabulary = Vocabulary.learn(summary, ONE_HOT_COLS, weight_col="n_listings")
    level_features = list_level_features(vocabulary)
    tasks = [
        # This collect is bounded by the pruning lists. All other levels stay in DataFrames.
        level_features.filter(~F.col("kept") & F.lit(prune)).collect,
        *(
            partial(GroupLevelCounts(key, cols, vocabulary, "n_listings").fit, summary)
            for key, cols in LEVEL_COUNT_COLS_BY_KEY.items()
        ),
    ]
    pruned_rows, *count_models = run_concurrently(summary.sparkSession, tasks)

    family_specs = [("indicator", name) for name in ONE_HOT_COLS]
    family_specs += [
        (f"{key}_sum", name)
        for key, cols in LEVEL_COUNT_COLS_BY_KEY.items()
        for name in cols
    ]
    families, when_clauses = [], []
    for kind, name in family_specs:
        pruned_levels = [
            row.level_no
            for row in pruned_rows
            if (row.family, row.column_name) == (kind, name)
        ]
        families.append(
            _build_feature_family(
                kind, name, vocabulary.size_of(name) - len(pruned_levels), pruned_levels
            )
        )
        position_sql = f"{start} + {_reindex_level_sql('level_no', pruned_levels)}"
        when_clauses.append(
            f"WHEN family = '{kind}' AND column_name = '{name}' THEN {position_sql}"
        )
        start += families[-1].width
    layout = level_features.selectExpr(
        f"CASE {' '.join(when_clauses)} END AS position", "feature"
    )
    return (
        [vocabulary.coder(), *count_models],
        families,
        layout.filter("position IS NOT NULL"),
    )


def _build_feature_family(
    kind: str, name: str, width: int, pruned_levels: Sequence[int]
) -> FeatureFamily:
    if kind == "indicator":
        value_sql = hot_value_sql(
            name, "map_loc_sum_weighted" if name == "loc" else None
        )
        return FeatureFamily.of_indicators(
            width, _reindex_level_sql(f"{name}_level_no", pruned_levels), value_sql
        )
    counts_sql = f"CAST({name}_by_{kind.removesuffix('_sum')} AS array<double>)"
    if pruned_levels:
        counts_sql = drop_array_items_sql(
            counts_sql, width + len(pruned_levels), pruned_levels
        )
    return FeatureFamily.of_values(
        width, f"coalesce({counts_sql}, array_repeat(double(NULL), {width}))"
    )


def _reindex_level_sql(level_col: str, pruned_levels: Sequence[int]) -> str:
    """Return SQL for a level's index after pruning, which is null for pruned levels."""
    if not pruned_levels:
        return level_col
    shift_sql = " + ".join(
        f"int({level_col} > {level_no})" for level_no in pruned_levels
    )
    return f"if({level_col} IN ({', '.join(map(str, pruned_levels))}), NULL, {level_col} - ({shift_sql}))"
