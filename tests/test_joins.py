"""Test that lookup joins match plain joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    sha1,
    spark_partition_id,
    when,
)

from parcelclock.entities.shipments import with_shipment_aggregates
from parcelclock.entities.warehouse import with_warehouse_aggregates
from parcelclock.operators.joins import JoinSkew, lookup_join
from parcelclock.operators.keys import RepeatedKey
from parcelclock.operators.skew import (
    HOT_KEY_ROWS,
    find_hot_keys,
    transform_with_skew_split,
)
from parcelclock.session import settings
from tests.support.compare import assert_same_rows, get_physical_plan, to_sorted_rows
from tests.support.tables import make_df

SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def make_skewed_df(spark, hot_key):
    """Return 90,000 rows where every third row has the hot key and the rest have unique keys."""
    key = when(col("id") % 3 == 0, lit(hot_key).cast("bigint")).otherwise(col("id"))
    return spark.range(0, 90_000, numPartitions=16).select(
        key.alias("k"), sha1(F.hex("id"))
    )


def get_largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join_on_large_inputs(spark, as_if_large, how):
    random_choice = random.Random(3).choice
    keys = [None, None, 1, 1, 1, 1, *range(30)]
    left_df = make_df(
        spark, "a int, k int", [(n % 5, random_choice([*keys, 99])) for n in range(80)]
    )
    lookup_df = make_df(
        spark, "k int, b int", [(random_choice(keys), n % 3) for n in range(80)]
    )
    joined_df = lookup_join(left_df, lookup_df, "k", how)
    assert joined_df.columns == ["k", "a", "b"]
    assert_same_rows(joined_df, left_df.join(lookup_df, "k", how))
    duplicated_df = left_df.union(
        make_df(spark, "a int, k int", [(0, 99), (0, 2)] * 10)
    ).repartition(4)
    salted_df = lookup_join(duplicated_df, lookup_df, "k", how, rows_from=duplicated_df)
    assert_same_rows(salted_df, duplicated_df.join(lookup_df, "k", how))


def test_lookup_join_matches_int_and_bigint_keys_on_large_inputs(spark, as_if_large):
    left_df = make_df(spark, "k int", [(1,), (2,)])
    lookup_df = make_df(spark, "k bigint, b int", [(1, 5), (2**40, 6)])
    assert to_sorted_rows(lookup_join(left_df, lookup_df, "k")) == [(1, 5), (2, None)]


def test_hot_lookup_key_is_distributed_across_partitions(spark, as_if_large):
    left_df = spark.range(1_000).selectExpr("id AS k", "id AS seeker")
    with settings(spark, SMALL_TASK_SETTINGS | {HOT_KEY_ROWS: "1000"}):
        assert (
            get_largest_task_share(left_df.join(make_skewed_df(spark, 0), "k", "left"))
            > 0.9
        )
        assert (
            get_largest_task_share(lookup_join(left_df, make_skewed_df(spark, 0), "k"))
            < 0.2
        )


def test_hot_left_key_uses_aqe_skew_join_with_aggregated_lookup(spark, as_if_large):
    counts_df = spark.range(90_000).groupBy(col("id").alias("k")).count()
    with settings(spark, SMALL_TASK_SETTINGS):
        joined_df = lookup_join(make_skewed_df(spark, 0), counts_df, "k", unique=True)
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_large):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    left_df = spark.range(0, 90_000, numPartitions=200).select(key.alias("k"))
    lookup_df = spark.range(90_000).selectExpr("id AS k", "id AS found")
    with settings(spark, {"spark.sql.adaptive.enabled": "false", HOT_KEY_ROWS: "1000"}):
        assert get_largest_task_share(lookup_join(left_df, lookup_df, "k")) > 1 / 3
        assert (
            get_largest_task_share(
                lookup_join(left_df, lookup_df, "k", rows_from=left_df)
            )
            < 0.2
        )


def test_null_keys_are_distributed_across_partitions(spark, as_if_large):
    lookup_df = spark.range(90_000).selectExpr("id AS k", "id AS found")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            make_skewed_df(spark, None), lookup_df, "k", unique=True
        )
        assert get_largest_task_share(joined_df) < 0.2


def test_null_keys_stay_distributed_after_chained_joins(spark, as_if_large):
    key = when(col("id") % 3 > 0, col("id"))
    orders_df = spark.range(90_000).select(
        F.hex("id").alias("order_id"),
        key.alias("external_order_id"),
        key.alias("reference_id"),
    )
    lookup_df = spark.range(90_000).selectExpr(
        "id AS external_order_id", "id AS reference_id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = with_warehouse_aggregates(
            orders_df, lookup_df, records=count("*")
        )
        assert (
            get_largest_task_share(
                with_shipment_aggregates(enriched_df, lookup_df, parcels=count("*"))
            )
            < 0.15
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_inaccurate_skew_profile_does_not_change_results(spark, as_if_large, how):
    left_df = make_df(
        spark, "k int, a int", [(n % 6 or None, n % 4) for n in range(40)]
    )
    lookup_df = make_df(
        spark, "k bigint, b int", [(n % 4 or None, n % 3) for n in range(30)]
    )
    skew_profile = JoinSkew(
        rows={1: 3, 2: 2, 5: 2, None: 9},
        lookup={2: 3, 3: 2, 4: 5, 5: 2, 77: 2, None: 4},
    )
    assert_same_rows(
        lookup_join(left_df, lookup_df, "k", how, heat=skew_profile),
        left_df.join(lookup_df, "k", how),
    )


def test_shared_hot_key_is_salted_on_both_sides(spark, as_if_large):
    left_df, lookup_df = (
        spark.range(0, 300, numPartitions=2).selectExpr(
            "id div 300 AS k", f"id AS {name}"
        )
        for name in "ab"
    )
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "500",
    }
    with settings(spark, spark_conf | {HOT_KEY_ROWS: "300"}):
        joined_df = lookup_join(
            left_df, lookup_df, "k", heat=JoinSkew({0: 300}, {0: 300})
        )
        partition_values_df = joined_df.groupBy(spark_partition_id()).agg(
            collect_set("a"), collect_set("b")
        )
        partition_input_sizes = [
            (len(a), len(b)) for _, a, b in partition_values_df.collect()
        ]
    assert (
        14 <= len(partition_input_sizes) <= 16
        and max(map(max, partition_input_sizes)) < 200
    )


def test_expect_unique_rejects_duplicate_lookup_keys(spark):
    left_df = make_df(spark, "k int", [(1,)])
    unique_df = make_df(spark, "k int, b int", [(1, 5), (None, 6), (None, 7)])
    assert to_sorted_rows(lookup_join(left_df, unique_df, "k", expect_unique=True)) == [
        (1, 5)
    ]
    with pytest.raises(RepeatedKey, match="1 values of k repeat, on up to 2 rows"):
        lookup_join(left_df, unique_df.union(unique_df), "k", expect_unique=True)


def test_lookup_join_rejects_unsupported_join_types_and_column_collisions(spark):
    with pytest.raises(ValueError, match="both sides have b"):
        lookup_join(
            make_df(spark, "k int, b int", []), make_df(spark, "k int, b int", []), "k"
        )
    with pytest.raises(ValueError, match="left or an inner"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_find_hot_keys_returns_most_frequent_keys_capped_at_partition_count(spark):
    df = make_df(
        spark, "k int", [(k or None,) for k in range(20) for _ in range(40 - k)]
    )
    assert find_hot_keys(df, "k") == []
    with settings(spark, {HOT_KEY_ROWS: "39"}):
        assert find_hot_keys(df, "k") == [None, 1]
    with settings(spark, {HOT_KEY_ROWS: "2"}):
        assert find_hot_keys(df, "k") == [None, *range(1, 8)]


def test_skew_split_routes_each_row_to_exactly_one_transform(spark, as_if_large):
    def make_label_transform(label):
        return lambda df: df.withColumn("plan", lit(label))

    input_df = make_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    result_df = transform_with_skew_split(
        input_df,
        "k",
        usual=make_label_transform("usual"),
        hot=make_label_transform("hot"),
    )
    assert to_sorted_rows(result_df) == [
        (None, "usual"),
        (1, "hot"),
        (1, "hot"),
        (2, "usual"),
    ]
