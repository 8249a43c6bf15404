import pytest
from pyspark.sql import functions as F

from rooftree.operators import relational
from rooftree.operators.lookup import BROADCAST_CONF_KEY, Lookup
from rooftree.workspace import create_local_df
from tests.support import assert_same_rows, get_query_plan


@pytest.fixture
def oddly_named(spark):
    return create_local_df(
        spark, [(1, 2, 3, 4)], "y int, `loc_St. A` int, `loc_b``c` int, other int"
    )


def test_column_names_are_matched_literally(oddly_named):
    assert relational.select_like(oddly_named, "loc_").columns == [
        "loc_St. A",
        "loc_b`c",
    ]
    assert relational.move_label_last(oddly_named, "y").first() == (2, 3, 4, 1)
    assert relational.drop_columns(
        oddly_named, ["loc_St. A", "absent", "Y"]
    ).first() == (1, 3, 4)


def test_align_columns_reports_all_missing_columns(oddly_named):
    assert relational.align_columns(oddly_named, ["other", "y"]).first() == (4, 1)
    with pytest.raises(ValueError, match="first, second"):
        relational.align_columns(oddly_named, ["y", "first", "second"])


def test_union_and_split_by_tag_round_trip(spark):
    top_df = create_local_df(spark, [(1, "a"), (1, "a")], "id int, text string")
    bottom_df = create_local_df(spark, [(1,)], "id int")
    union_df = relational.union_with_tags({"top": top_df, "bottom": bottom_df}, "side")
    split_dfs = relational.split_by_tag(union_df, "side", ["top", "bottom"])
    assert [df.collect() for df in split_dfs] == [top_df.collect(), [(1, None)]]


def test_joins_suffix_or_reject_conflicting_columns(spark):
    left_df = create_local_df(spark, [(1, "a"), (2, "b")], "id int, x string")
    right_df = create_local_df(
        spark, [(2, "c", 5), (3, "d", 6)], "id int, x string, y int"
    )
    joined_df = relational.join_with_suffix(left_df, right_df, ["id"], "_new")
    assert joined_df.columns == ["id", "x", "x_new", "y"]
    assert_same_rows(joined_df.collect(), [(1, "a", None, None), (2, "b", "c", 5)])
    outer_joined_df = relational.attach_columns(left_df, right_df.drop("x"), ["id"])
    assert_same_rows(
        outer_joined_df.collect(), [(1, "a", None), (2, "b", 5), (3, None, 6)]
    )
    with pytest.raises(ValueError, match="columns: x"):
        relational.attach_columns(left_df, right_df, ["id"])


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_is_broadcast_only_within_threshold(
    spark, configure, limit, join, match_nulls
):
    configure({BROADCAST_CONF_KEY: limit})
    df = create_local_df(spark, [("a",), ("A",), (None,)], "key string")
    lookup_df = create_local_df(spark, [("a", 1), (None, 2)], "key string, value int")
    joined_df = Lookup.of(lookup_df, ["key"], match_nulls).attach(df)
    assert join in get_query_plan(joined_df)
    expected = [("a", 1), ("A", None), (None, 2 if match_nulls else None)]
    assert_same_rows(joined_df.collect(), expected)


def test_large_lookup_uses_skew_join_for_hot_key(spark, configure):
    configure(
        {
            BROADCAST_CONF_KEY: 0,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id % 3000)")
    )
    joined_df = Lookup.of(df.groupBy("key").count(), ["key"]).attach(df)
    assert sum(row["count"] == 30_000 for row in joined_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(joined_df)
