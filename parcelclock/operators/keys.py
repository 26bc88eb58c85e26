"""Uniqueness and skew checks for join keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from parcelclock.functions.flags import zero_if_null

_SKETCH_MERGE_TASKS = 64


class RepeatedKey(ValueError):
    """Raised when a key that should be unique appears on multiple rows."""


def compute_key_stats(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the total row count and the null, distinct and duplicate key counts."""
    row_count = col("count")
    has_key = isnotnull(key)
    duplicate_key_count = count_if(has_key & (row_count > 1))
    return (
        df.groupBy(key)
        .count()
        .agg(
            zero_if_null(F.sum(row_count)).alias("row_count"),
            zero_if_null(F.sum(when(~has_key, row_count))).alias("null_keys"),
            count(key).alias("distinct_keys"),
            duplicate_key_count.alias("repeated_keys"),
            zero_if_null(F.max(when(has_key, row_count))).alias("max_rows_per_key"),
            (duplicate_key_count == 0).alias("is_unique"),
        )
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``RepeatedKey`` if a non-null key appears on more than one row."""
    stats = compute_key_stats(df, key).first()
    if not stats.is_unique:
        raise RepeatedKey(
            f"{stats.repeated_keys} values of {key} repeat, "
            f"on up to {stats.max_rows_per_key} rows"
        )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find key values with a large share of the rows, in one scan and without shuffling keys.

    Returns the key, ``estimated_rows`` and the exact ``total_rows``; null counts as a value. The
    frequent-items sketch overcounts by less than a quarter of ``min_share`` of the rows and never
    undercounts, so every value at ``min_share`` is returned and none below three quarters of it is.
    The per-partition sketches are merged in two stages, so that no single task receives them all.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch_df = (
        df.groupBy(spark_partition_id() % _SKETCH_MERGE_TASKS)
        .agg(
            call_function(
                "approx_top_k_accumulate", col(key), lit(max_items_tracked)
            ).alias("sketch"),
            count("*").alias("rows"),
        )
        # An empty table must produce no group here, because Spark cannot combine zero sketches.
        .groupBy(col("rows") > 0)
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    return (
        sketch_df.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_rows"
        )
        .toDF(key, "estimated_rows", "total_rows")
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )
