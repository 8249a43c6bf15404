import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rooftree.plans import feature_tables
from rooftree.plans.listings import read_all_listings, union_listings
from rooftree.plans.recipes import FIXED_FEATURES, PRUNED_FIXED_FEATURES, learn_features
from rooftree.sources.tables import read_table
from rooftree.workspace import create_local_df
from tests.support import assert_same_rows

LISTING_SCHEMA = "id bigint, loc string, title string, bedroom double, bathroom double, parking_space double"
TRAIN_ROWS = [
    (1, "Alpha", "Flat", 2.0, 1.0, 1.0, 100.0),
    (2, "Alpha", "Mansion", 5.0, 4.0, 6.0, 900.0),
    (3, "Beta", "Flat", 2.0, 2.0, None, 300.0),
    (4, None, "Flat", 3.0, 1.0, 2.0, 200.0),
    (5, "Gamma", None, None, 2.0, 1.0, 400.0),
    (6, "Beta", "Villa", 1.0, None, None, 150.0),
]
TEST_ROWS = [
    (7, "Alpha", "Flat", 4.0, 3.0, 2.0),
    (8, "Delta_East", "Mansion", 1.0, 1.0, 1.0),
]
EXPECTED_FEATURES = {
    "map_loc_sum_weighted": [0, 0, 5, 0, 7, 5, 0, 6],
    "map_title_sum_weighted": [1, 2, 1, 1, 0, 6, 1, 2],
    "n_loc_weighted": [
        0,
        0,
        math.log(4),
        None,
        math.log(13),
        math.log(4),
        0,
        math.log(7),
    ],
    "n_unweighted": [0, 0, None, 0, None, None, 0, 1],
    "sum_weighted": [4, 8, 10, 5, 11, 16, 6, 11],
    "n_log_weighted": [0, 0, 0, None, None, 4 * math.log(4) * math.log(9), 0, 0],
    "pair_bedroom_mean": [3, 5, 2, None, None, 1, 3, 1],
    "pair_code": [0, 1, 2, None, None, 3, 0, None],
    "loc_target": [
        *map(math.log, (500, 500, 225)),
        None,
        *map(math.log, (400, 225, 500)),
        None,
    ],
    "title_Flat_loc_sum": [2, 2, 1, None, 0, 1, 2, 0],
    "bedroom_2.0_title_sum": [2, 0, 2, 2, None, 0, 2, 0],
    "loc_Delta_East": [0, 0, 0, 0, 0, 0, 0, 6],
    "loc_nan": [0, 0, 0, 1, 0, 0, 0, 0],
    "title_Mansion": [0, 1, 0, 0, 0, 0, 0, 1],
}


def test_features_match_expected_values_and_ignore_test_prices(spark):
    train_df = create_local_df(spark, TRAIN_ROWS, f"{LISTING_SCHEMA}, price double")
    test_df = create_local_df(spark, TEST_ROWS, LISTING_SCHEMA).withColumn(
        "price", F.lit(1e9)
    )
    listings_df = union_listings(train_df, test_df)
    features = learn_features(listings_df, "unpruned")
    rows = sorted(features.transform(listings_df).select("id", "features").collect())
    for name, expected in EXPECTED_FEATURES.items():
        feature_index = features.names.index(name)
        assert [row.features[feature_index] for row in rows] == pytest.approx(
            expected
        ), name


def test_union_listings_rejects_test_table_with_missing_column(spark):
    train_df = create_local_df(spark, TRAIN_ROWS, f"{LISTING_SCHEMA}, price double")
    with pytest.raises(ValueError, match="bathroom"):
        union_listings(train_df, train_df.drop("bathroom"))


def compute_reference_level_features(listings, weights):
    """Yield (name, values) for the one-hot and group-count features of each categorical level."""

    def get_levels(column):
        levels = sorted({row[column] for row in listings}, key=lambda v: (v is None, v))
        suffixes = [
            "nan" if v is None else v if isinstance(v, str) else v + 0.0 for v in levels
        ]
        return [
            (level, f"{column}_{suffix}") for level, suffix in zip(levels, suffixes)
        ]

    for column in ("loc", "title", "bathroom", "bedroom", "parking_space"):
        for level, label in get_levels(column):
            weight = weights[level] if column == "loc" and level is not None else 1
            yield label, [weight * (row[column] == level) for row in listings]
    count_cols = ("bedroom", "bathroom", "parking_space")
    for key, columns in [("loc", ("title", *count_cols)), ("title", count_cols)]:
        for column in columns:
            counts = Counter((row[key], row[column]) for row in listings)
            for level, label in get_levels(column):
                values = [
                    None if row[key] is None else counts[row[key], level]
                    for row in listings
                ]
                yield f"{label}_{key}_sum", values


def test_unpruned_matrix_matches_reference_implementation(spark, awkward_dir, tmp_path):
    matrix_df = feature_tables.engineered_matrix(
        spark, awkward_dir, str(tmp_path), prune=False
    )
    rows = sorted(matrix_df.collect(), key=lambda row: row[:2])
    listings = sorted(
        read_all_listings(spark, awkward_dir).collect(), key=lambda row: row[:2]
    )
    weights = {
        listing.loc: row.map_loc_sum_weighted for listing, row in zip(listings, rows)
    }
    names = sorted(read_table(spark, str(tmp_path), "feature_names").collect())

    assert matrix_df.columns == [
        "dataset",
        "id",
        *(name.column_name for name in names),
        "price",
    ]
    assert all(re.fullmatch("[a-z0-9_]+", name) for name in matrix_df.columns)
    actual = [
        (name.feature, [row[name.column_name] for row in rows]) for name in names[27:]
    ]
    assert actual == list(compute_reference_level_features(listings, weights))


def test_pruned_matrix_contains_selected_features(spark, small_dir, tmp_path):
    matrix_df = feature_tables.engineered_matrix(spark, small_dir, str(tmp_path))
    fixed = [name for name in FIXED_FEATURES if name not in PRUNED_FIXED_FEATURES]
    selected = (
        feature_tables.engineered_columns(spark, small_dir).filter("kept").collect()
    )
    names = read_table(spark, str(tmp_path), "feature_names").collect()
    assert len(fixed) == 19
    assert sorted(row.feature for row in names) == sorted(
        fixed + [row.feature for row in selected]
    )

    train, test = (
        read_table(spark, str(tmp_path), f"{t}_features") for t in ("train", "test")
    )
    assert train.columns == test.columns == matrix_df.columns[1:]
    common_cols = ["dataset", "id", *fixed, "price"]
    features_df = feature_tables.engineered_features(
        spark, small_dir, str(tmp_path), prune=True
    )
    assert_same_rows(matrix_df.select(common_cols).collect(), features_df.collect())

    layout = sorted(read_table(spark, str(tmp_path), "level_layout").collect())
    assert layout == [(row.position - 20, row.feature) for row in sorted(names)[19:]]
    assert "bathroom_1.5_loc_sum" in dict(layout).values()
    dense = {row[:2]: row[21:-1] for row in matrix_df.collect()}
    for row in read_table(spark, str(tmp_path), "level_features").collect():
        sparse = dict(zip(row.indices, row.values))
        assert tuple(sparse.get(position, 0) for position, _ in layout) == dense.pop(
            row[:2]
        )
    assert not dense


def test_pruning_preserves_remaining_feature_values(spark, awkward_dir):
    listings_df = read_all_listings(spark, awkward_dir)
    columns = {}
    for name in ("pruned", "unpruned"):
        features = learn_features(listings_df, name)
        rows = features.transform(listings_df).orderBy("dataset", "id").collect()
        columns[name] = set(
            zip(features.names, zip(*(row.features for row in rows)), strict=True)
        )
    assert columns["pruned"] < columns["unpruned"]
