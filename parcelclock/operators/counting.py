"""Compute multiple conditional distinct counts of a column in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, when

from parcelclock.functions import ColumnOrName


def count_distinct_by_group(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    total: str,
    **conditions: ColumnOrName
) -> DataFrame:
    """Count distinct non-null values of ``value_col`` per group, overall and per named condition.

    A value satisfies a condition if any of its rows in the group does. Multiple ``count_distinct``
    aggregates would expand every row once per count. Pre-aggregating by group and value avoids that
    expansion and distributes skewed groups across partitions.
    """
    per_value = rows.groupBy(*by, value_col).agg(
        count(value_col).alias(total),
        *(bool_or(condition).alias(name) for name, condition in conditions.items()),
    )
    return per_value.groupBy(*by).agg(
        count(value_col).alias(total),
        *(count(when(col(name), col(value_col))).alias(name) for name in conditions),
    )
