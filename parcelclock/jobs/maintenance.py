"""Maintenance jobs for published tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from parcelclock.operators.unions import union_all
from parcelclock.sinks.compaction import compact, get_file_sizes
from parcelclock.sinks.tables import FolderTable


def compact_orders(table: FolderTable) -> DataFrame:
    """Compact an orders table and return row, order, file and byte counts per partition."""
    compact(table)
    counts = table.read("order_id string, dt date").groupBy("dt")
    counts = counts.agg(
        count("*").alias("row_count"), count_distinct("order_id").alias("orders")
    )
    agg_exprs = (
        F.sum(name).alias(name) for name in ("row_count", "orders", "files", "bytes")
    )
    return union_all([counts, get_file_sizes(table)]).groupBy("dt").agg(*agg_exprs)
