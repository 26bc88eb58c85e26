"""Standalone queries for individual report sections.

Each section reuses the report's column definitions but joins only the lookups it needs, so it is
cheaper than the full report and avoids fan-out from unrelated lookups.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelclock.plans.report import columns
from parcelclock.plans.report.lookups import ReportSources
from parcelclock.sources import DEFAULT_WINDOW, Lookback, Source, open_tables


def report_order_columns(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return order identifiers, locations, placement time and flags, without any lookups."""
    sources = ReportSources(open_tables(spark, source), window)
    return sources.orders().select(columns.to_select_list(columns.order_columns()))


def report_shipment_columns(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Each shipment's dispatch and delivery times, courier, late cancellation and wrong address."""
    sources = ReportSources(open_tables(spark, source), window)
    return _select_shipment_section(
        sources.orders(sources.shipments()), columns.shipment_columns()
    )


def report_promise_flags(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return each shipment's deadline, delivery time, and SLA adherence and breach flags."""
    sources = ReportSources(open_tables(spark, source), window)
    joined_df = sources.orders(sources.shipments(sources.milestones()))
    return _select_shipment_section(joined_df, columns.promise_columns())


def report_delivery_turnaround(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return minutes to delivery from placement (total and excluding one night) and ready time."""
    sources = ReportSources(open_tables(spark, source), window)
    joined_df = sources.orders(
        sources.warehouse(), sources.shipments(sources.milestones())
    )
    return _select_shipment_section(joined_df, columns.turnaround_columns())


def report_warehouse_turnaround(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return picking and billing timestamps, turnaround in minutes, delivery charge and GMV."""
    sources = ReportSources(open_tables(spark, source), window)
    joined_df = sources.orders(sources.warehouse(), sources.shipments())
    return _select_shipment_section(joined_df, columns.warehouse_columns())


def report_confirmation_flags(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return each order's confirmation call details from either order system."""
    sources = ReportSources(open_tables(spark, source), window)
    return _select_order_section(
        sources.orders(sources.confirmations()), columns.confirmation_columns()
    )


def report_priority_fees(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row per priority fee charged by either order system."""
    sources = ReportSources(open_tables(spark, source), window)
    return _select_order_section(sources.orders(sources.fees()), columns.fee_columns())


def report_cashback(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return credited cashback, based on old-system records or wallet transactions."""
    sources = ReportSources(open_tables(spark, source), window)
    return _select_order_section(
        sources.orders(sources.cashbacks()), columns.cashback_columns()
    )


def report_customer_and_retailer(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return each order's customer segment and supplying retailer type."""
    sources = ReportSources(open_tables(spark, source), window)
    joined_df = sources.orders(sources.customers(), sources.partners())
    return _select_order_section(joined_df, columns.segment_columns())


def report_last_mile_links(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return each shipment's latest trip and task, first attempt time and pickup scan flag."""
    sources = ReportSources(open_tables(spark, source), window)
    shipments = sources.shipments(
        sources.pickups(), sources.milestones(), sources.latest_tasks()
    )
    return _select_shipment_section(
        sources.orders(shipments), columns.last_mile_columns()
    )


def report_green_to_jit(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return product counts and flag orders procured just in time despite being fully in stock."""
    sources = ReportSources(open_tables(spark, source), window)
    joined_df = sources.orders(sources.old_stock(), sources.new_stock())
    return _select_order_section(joined_df, columns.stock_columns())


def _select_order_section(df: DataFrame, section_columns: columns.Columns) -> DataFrame:
    return df.select("order_id", *columns.to_select_list(section_columns))


def _select_shipment_section(
    df: DataFrame, section_columns: columns.Columns
) -> DataFrame:
    return df.select(
        "order_id", "shipment_id", *columns.to_select_list(section_columns)
    )
