"""Key-sorted Parquet files that support selective lookups without a full scan.

Parquet stores min/max statistics for every page. With small pages sorted by key, a key range
predicate lets the reader skip every page that cannot match.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, spark_partition_id

from parcelclock.paths import SharedPath

_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_MAX_RANGES = 256


def write_sorted(
    df: DataFrame, keys: Sequence[str], path: SharedPath, apart: bool = False
) -> None:
    """Write files sorted by key. ``apart`` also range-partitions them, at the cost of an extra shuffle."""
    if keys:
        df = (df.repartitionByRange(*keys) if apart else df).sortWithinPartitions(*keys)
    df.write.options(**_PARQUET_PAGE_OPTIONS).parquet(str(path), mode="overwrite")


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate that matches every key in ``keys_df``, with possible false positives.

    Runs a Spark job for each column of ``keys_df`` and collects a bounded number of ranges for each.
    """
    return reduce(
        and_,
        (_build_key_range_filter(keys_df.select(key), key) for key in keys_df.columns),
    )


def _build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    distinct_df = keys_df.distinct()
    ranges = [(value, value) for (value,) in distinct_df.take(_MAX_RANGES + 1)]
    if len(ranges) > _MAX_RANGES:
        partitioned_df = distinct_df.repartitionByRange(_MAX_RANGES // 8, key)
        by_partition = partitioned_df.groupBy(spark_partition_id(), isnull(key))
        ranges = [
            row[-2:] for row in by_partition.agg(F.min(key), F.max(key)).collect()
        ]
    predicates = [
        isnull(key) if low is None else col(key).between(low, high)
        for low, high in ranges
    ]
    return _balanced_or(predicates) if predicates else lit(False)


def _balanced_or(predicates: Sequence[Column]) -> Column:
    """Combine predicates into a balanced OR tree to keep the expression shallow."""
    mid = len(predicates) // 2
    return (
        _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )
