"""Exact percentiles of groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, when


def compute_exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute per-group ``count``, ``mean`` and named percentiles of integers, such as seconds.

    A percentile p is the value at position ``p * (count - 1)``, interpolated linearly; nulls are
    ignored. Spark's built-in ``percentile`` buffers a group's values in one task's memory. This
    counts rows by value across the cluster and sorts only the counts, spilling to disk if needed.
    A group's size is then bounded by its value range, regardless of its row count.
    """
    value_counts = (
        df.filter(isnotnull(value_column))
        .groupBy(*group_by, value_column)
        .agg(count("*").alias("_rows"))
    )
    group_window = Window.partitionBy(*group_by)
    row_count = F.sum("_rows")
    cumulative_counts = value_counts.withColumns(
        {
            "_rows_so_far": row_count.over(group_window.orderBy(value_column)),
            "count": row_count.over(group_window),
        }
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_rows_so_far") > position, col(value_column)))

    def interpolate_percentile(quantile: float) -> Column:
        position = (col("count") - 1) * quantile
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position % 1)

    return cumulative_counts.groupBy(*group_by, "count").agg(
        (F.sum(col(value_column).cast("double") * col("_rows")) / row_count).alias(
            "mean"
        ),
        *(
            interpolate_percentile(quantile).alias(name)
            for name, quantile in percentiles.items()
        ),
    )
