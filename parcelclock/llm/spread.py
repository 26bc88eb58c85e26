"""Salted aggregations and joins for skewed keys.

Salts are derived from row content, so partitioning is deterministic across task retries. Lookup rows
are replicated only to the salts where their key occurs: once for a rare key, to all salts for a hot key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from parcelclock.operators.skew import get_input_sizes, get_shuffle_partitions

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

_SALTS_PER_TASK = 4


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: str = "true",
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add per-key aggregates to each row, and keep the groups that satisfy ``having``.

    Each aggregate is a (function, column) pair. The function must be able to merge its own partial
    results (min, max or sum). Rows with a null key are dropped.
    """
    salted = _with_salt(df, salt_by)
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    key_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {name: spec[0](name).over(key_window) for name, spec in aggregates.items()}
    )
    return salted.join(final_aggs.filter(having), [key, "salt"]).drop("salt")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df``, which may be skewed on ``key``, to a lookup table with no hot keys."""
    salted = _with_salt(df, salt_by)
    replicated_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "salt"], how).drop("salt")


def repartition_small_input(
    df: DataFrame, bytes_per_task: int = 4_000_000
) -> DataFrame:
    """Repartition an input that is so small that its scan would leave most cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if sum(get_input_sizes(df)) < num_cores * bytes_per_task
        else df
    )


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return df.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)).cast("int"))
