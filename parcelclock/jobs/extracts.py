"""Two lightweight extracts with one row per priority order and shipment."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelclock.functions.times import day_of
from parcelclock.jobs.nightly import publish_window
from parcelclock.jobs.staging import stage_tables
from parcelclock.paths import Folder, resolve_job_folder
from parcelclock.plans.report.lookups import ReportSources
from parcelclock.sinks.tables import FolderTable
from parcelclock.sources import (
    DEFAULT_AS_OF,
    LOOKBACK_DAYS,
    Lookback,
    Source,
    open_tables,
)

ORDER_SIZE_STAGES = ("priority_orders", "recent_shipments", "item_availability")

_HISTORY_SCHEMA = "order_id string, shipment_id bigint, delivered_time timestamp_ntz, as_of date, dt date"
_LAST_TWO_MONTH_ENDS = (DEFAULT_AS_OF.replace(day=1) - timedelta(days=1), DEFAULT_AS_OF)


def report_rolling_overwrite(
    spark: SparkSession,
    source: Source,
    run_dates: Sequence[date] = _LAST_TWO_MONTH_ENDS,
    days: int = LOOKBACK_DAYS,
    folder: Folder | None = None,
) -> DataFrame:
    """Publish deliveries for each run date to one table, preserving older partitions.

    Each run reads only the data ingested by its run date, and records that date in ``as_of``.
    """
    tables = open_tables(spark, source)
    history = FolderTable(
        spark, resolve_job_folder(spark, "deliveries", folder) / "delivery_history"
    )
    for as_of in run_dates:
        window = Lookback(as_of, days, closed=True)
        sources = ReportSources(tables, window)
        deliveries_df = sources.orders(sources.shipments()).select(
            "order_id",
            "shipment_id",
            "delivered_time",
            lit(as_of).alias("as_of"),
            day_of("order_placed_at").alias("dt"),
        )
        publish_window(deliveries_df, history, window)
    return history.read(_HISTORY_SCHEMA)


def publish_order_sizes(
    spark: SparkSession, source: Source, window: Lookback, folder: Folder
) -> DataFrame:
    """Publish the product count per order, reusing any completed staging tables."""
    staged_tables = stage_tables(
        spark, source, window, folder, ORDER_SIZE_STAGES, resume=True
    )
    sources = ReportSources(open_tables(spark, source), window, staged_tables)
    order_sizes_df = sources.orders(sources.old_stock(), sources.shipments()).select(
        "order_id", "shipment_id", "total_ucodes", day_of("order_placed_at").alias("dt")
    )
    target = FolderTable(
        spark, resolve_job_folder(spark, "report", folder) / "order_sizes"
    )
    target.replace_all(order_sizes_df)
    return target.read(order_sizes_df.schema)
