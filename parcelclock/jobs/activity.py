"""Approximate distinct active shipments over rolling windows, using daily HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    when,
)

from parcelclock.paths import Folder, resolve_job_folder
from parcelclock.sinks.tables import FolderTable
from parcelclock.sources import Source, open_tables

# 2**15 HyperLogLog registers: at most 32 KB per day, with a standard error of 0.6%.
_SKETCH_PRECISION = 15


def build_daily_summaries(task_logs: DataFrame) -> DataFrame:
    """Compute the log count and an HLL sketch of shipment ids for each ``dt`` partition."""
    summaries = task_logs.groupBy("dt").agg(
        count("*").alias("log_rows"),
        hll_sketch_agg("shipment_id", _SKETCH_PRECISION).alias("sketch"),
    )
    return summaries.select("log_rows", "sketch", "dt")


def estimate_rolling_active_shipments(
    summaries: DataFrame, window_days: Sequence[int] = (1, 7, 60)
) -> DataFrame:
    """Estimate distinct active shipments over the rolling windows ending on each summary date."""
    age = col("age")
    return (
        summaries.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("dt", age).alias("dt"))
        .agg(
            F.max(when(age == 0, col("log_rows"))).alias("log_rows"),
            *(
                hll_sketch_estimate(
                    hll_union_agg(when(age < days, col("sketch")))
                ).alias(f"shipments_{days}d")
                for days in window_days
            ),
        )
        .filter(isnotnull("log_rows"))
    )


def approx_rolling_shipments(
    spark: SparkSession, source: Source, folder: Folder | None = None
) -> DataFrame:
    """Store a summary of each day's logs, and estimate active shipments over 1, 7 and 60 days.

    Only partitions present in the source are overwritten, so it may contain just the new days.
    """
    summaries = build_daily_summaries(open_tables(spark, source)["task_logs"])
    table = FolderTable(
        spark, resolve_job_folder(spark, "activity", folder) / "daily_activity"
    )
    table.replace_days(summaries)
    return estimate_rolling_active_shipments(table.read(summaries.schema))
