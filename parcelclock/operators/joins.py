"""Lookup joins that stay evenly distributed when one key holds a large share of the rows.

Adaptive query execution (AQE) splits skewed join partitions, with three limitations. It cannot
when one side is already partitioned, such as a lookup aggregated by its key. It never splits the
right side of a left join. And it measures compressed bytes, so it misses skew from duplicate rows.
``lookup_join`` handles all three. It adds no broadcast hint: Spark chooses between a broadcast and
a shuffle from measured sizes.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from parcelclock.functions.flags import null_safe_isin
from parcelclock.operators.keys import require_unique
from parcelclock.operators.skew import (
    get_hot_key_threshold,
    is_large,
    profile_keys,
    get_shuffle_partitions,
)

_KEY = "_lookup_key"
_ROW_SALT = "_row_salt"
_LOOKUP_SALT = "_lookup_salt"

# Salts hash unevenly across tasks, so use several for each task's worth of rows.
_SALTS_PER_TASK = 4
_MIN_TASKS = 32


class JoinSkew(NamedTuple):
    """Hot join key values and their estimated row counts for each side; None if unknown."""

    rows: Mapping | None = None
    lookup: Mapping | None = None


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "left",
    *,
    unique: bool = False,
    expect_unique: bool = False,
    rows_from: DataFrame | None = None,
    heat: JoinSkew = JoinSkew(),
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Return a skew-safe equivalent of ``df.join(lookup_df, on, how)`` for a left or inner join.

    Duplicate lookup keys multiply rows, and null keys never match. A large lookup with no skew
    profile in ``heat`` is sampled for hot keys, which triggers a Spark job.

    Args:
        unique: The lookup has one row per key by construction, so it need not be sampled.
        expect_unique: Validate that the lookup keys are unique, and raise on duplicates.
        rows_from: The source table of ``df``, to be sampled if ``df`` may contain many duplicates.
        heat: Hot keys found by profiling the tables. An inaccurate profile does not affect the
            result. If it shows no hot key on either side, a plain join is used.
        row_id: Columns that identify a row, used to distribute rows with a hot or null key.
            Defaults to the first non-key column.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or an inner join, not {how!r}")
    if common_columns := (set(df.columns) & set(lookup_df.columns)) - {on}:
        raise ValueError(f"both sides have {', '.join(sorted(common_columns))}")
    if expect_unique:
        require_unique(lookup_df, on)
    is_large_lookup = is_large(lookup_df)
    if not is_large_lookup and not is_large(df):
        return df.join(lookup_df, on, how)

    row_hot_keys, lookup_hot_keys = heat
    if (
        is_large_lookup
        and lookup_hot_keys is None
        and how == "left"
        and not (unique or expect_unique)
    ):
        lookup_hot_keys = profile_keys(lookup_df, [on])[on]
    if is_large_lookup and row_hot_keys is None and rows_from is not None:
        row_hot_keys = profile_keys(rows_from, [on])[on]
    lookup_hot_keys = {
        value: count
        for value, count in (lookup_hot_keys or {}).items()
        if value is not None
    }
    if row_hot_keys is not None and not row_hot_keys and not lookup_hot_keys:
        return df.join(lookup_df, on, how)

    columns = [on, *(name for name in df.columns + lookup_df.columns if name != on)]
    row_id = row_id or [name for name in df.columns if name != on][:1]
    lookup_df = lookup_df.withColumnRenamed(on, _KEY).filter(isnotnull(_KEY))
    condition = _build_splittable_condition(df, lookup_df, on, row_id)
    if not is_large_lookup or not (row_hot_keys or lookup_hot_keys):
        return df.join(lookup_df, condition, how).select(columns)
    skew = JoinSkew(row_hot_keys or {}, lookup_hot_keys)
    return _salted_join(df, lookup_df, on, how, condition, skew, row_id).select(columns)


def _build_splittable_condition(
    df: DataFrame, lookup_df: DataFrame, on: str, row_id: Sequence[str]
) -> Column:
    """Build an equi-join condition on both the keys and their hashes.

    The hashes do not change which rows match. They force a new shuffle on both sides, which Spark
    can then split, and they distribute null-key rows across partitions.
    """
    key_type = df.select(on).union(lookup_df.select(_KEY)).schema[0].dataType
    row_key = col(on).cast(key_type)
    lookup_key = col(_KEY).cast(key_type)
    row_hash = when(isnull(on), F.hash(on, *row_id)).otherwise(F.hash(row_key))
    return (row_key == lookup_key) & (row_hash == F.hash(lookup_key))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str,
    condition: Column,
    heat: JoinSkew,
    row_id: Sequence[str],
) -> DataFrame:
    """Join each hot key on a two-dimensional salt grid, sized by its row count on each side.

    Each input row is assigned to one grid row and replicated along it, and each lookup row to one
    grid column, so every pair matches in exactly one cell. Salts hash the row content and input
    partition ID, which also distributes duplicates and is deterministic across task retries.
    """
    spark = df.sparkSession

    def assign_salt(num_salts: Column, hash_columns: Sequence[str]) -> Column:
        return pmod(F.hash(spark_partition_id(), *hash_columns), num_salts)

    height, width = (_get_salt_count(spark, on, hot_keys) for hot_keys in heat)
    first_salt = col(_ROW_SALT) * width
    salted_df = df.withColumn(_ROW_SALT, assign_salt(height, row_id)).withColumn(
        _ROW_SALT, explode(sequence(first_salt, first_salt + width - 1))
    )
    is_first_replica = col(_ROW_SALT) % width == 0

    height, width = (_get_salt_count(spark, _KEY, hot_keys) for hot_keys in heat)
    lookup_salt = assign_salt(width, lookup_df.columns) if heat.lookup else lit(0)
    salted_lookup_df = lookup_df.withColumn(_LOOKUP_SALT, lookup_salt).withColumn(
        _LOOKUP_SALT, explode(sequence(_LOOKUP_SALT, height * width - 1, width))
    )

    joined_df = salted_df.join(
        salted_lookup_df, condition & (col(_ROW_SALT) == col(_LOOKUP_SALT)), how
    )
    if how == "inner" or not heat.lookup:
        return joined_df
    # Keep an unmatched replica only if its key is missing from the lookup entirely.
    existing_hot_keys = (
        lookup_df.filter(null_safe_isin(_KEY, heat.lookup))
        .agg(collect_set(_KEY))
        .scalar()
    )
    is_key_missing = ~null_safe_isin(on, heat.lookup) | ~array_contains(
        existing_hot_keys, col(on)
    )
    return joined_df.filter(isnotnull(_KEY) | (is_first_replica & is_key_missing))


def _get_salt_count(spark: SparkSession, key: str, hot_keys: Mapping) -> Column:
    """Return each key's salt count: a capped power of two scaled to its rows, or 1 if not hot."""
    max_salts = _SALTS_PER_TASK * max(get_shuffle_partitions(spark), _MIN_TASKS)
    rows_per_salt = get_hot_key_threshold(spark) / _SALTS_PER_TASK
    values_by_salt_count = defaultdict(list)
    for value, count in hot_keys.items():
        values_by_salt_count[
            min(max_salts, 2 ** max(math.ceil(math.log2(count / rows_per_salt)), 0))
        ].append(value)
    salt_count_expr = lit(1)
    for salt_count, values in values_by_salt_count.items():
        salt_count_expr = when(null_safe_isin(key, values), salt_count).otherwise(
            salt_count_expr
        )
    return salt_count_expr
