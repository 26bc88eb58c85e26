"""Top-N rows per group.

Spark applies the limit to each input partition before the shuffle, so a skewed group sends only a
few rows per partition to its task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

from parcelclock.functions import ColumnOrName


def get_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``."""
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_column) <= limit)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int = 1
) -> DataFrame:
    """Return the ``limit`` rows with the greatest ``order_by`` values for each key.

    Later columns break ties; nulls rank lowest.
    """
    sort_order = [desc_nulls_last(column) for column in order_by]
    return get_top_n_per_group(df, keys, sort_order, limit, "_recency").drop("_recency")
