"""Report variants that fix its three known simplifications, for side-by-side comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnotnull, lit

from parcelclock.entities.money import aggregate_credits_by_order, get_guarantee_credits
from parcelclock.entities.orders import priority_orders, reported_orders, with_deadline
from parcelclock.entities.shipments import (
    join_distinct_orders_and_shipments,
    with_shipment_aggregates,
)
from parcelclock.entities.warehouse import with_warehouse_aggregates
from parcelclock.functions.flags import first_matching_label, matched_flag
from parcelclock.functions.promises import end_of_day_deadline
from parcelclock.functions.times import (
    minutes_between,
    minutes_excluding_one_night,
    working_minutes,
)
from parcelclock.operators.joins import lookup_join
from parcelclock.sources import DEFAULT_WINDOW, Lookback, Source, Tables, open_tables


def promise_deadline_fallback(spark: SparkSession, source: Source) -> DataFrame:
    """Check each shipment against its committed deadline, falling back to the original estimate."""
    committed_col = "committed_expected_delivery_date"
    estimate_col = "original_order_edd"
    deadline = end_of_day_deadline(committed_col, fallback=estimate_col)
    is_late = col("delivered_time") > deadline
    deadline_sources = {
        "committed": isnotnull(committed_col),
        "original": isnotnull(estimate_col),
    }
    return _join_order_shipments(open_tables(spark, source), "left").select(
        "order_id",
        "shipment_id",
        deadline.alias("deadline"),
        first_matching_label(deadline_sources, "none").alias("deadline_source"),
        first_matching_label(
            {"breached": is_late, "adhered": ~is_late}, "unknown"
        ).alias("verdict"),
    )


def working_minutes_all_nights(spark: SparkSession, source: Source) -> DataFrame:
    """Compute minutes to delivery: elapsed, excluding one night (as reported), and excluding all nights."""
    interval_cols = ("order_placed_at", "delivered_time")
    return (
        _join_order_shipments(open_tables(spark, source), "inner")
        .select(
            "order_id",
            "shipment_id",
            minutes_between(*interval_cols).alias("elapsed_minutes"),
            minutes_excluding_one_night(*interval_cols).alias("report_minutes"),
            working_minutes(*interval_cols).alias("working_minutes"),
        )
        .filter("elapsed_minutes > 0")
    )


def one_row_per_order(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return the report's key metrics at order grain, so they can be summed without double counting."""
    tables = open_tables(spark, source)
    orders = with_deadline(reported_orders(tables, window))
    shipments = window.scan(tables["shipments"])
    enriched_orders = with_shipment_aggregates(
        orders,
        shipments,
        shipments=count_distinct("shipment_id"),
        delivered_time=F.max("delivered_time"),
    )
    enriched_orders = with_warehouse_aggregates(
        enriched_orders,
        window.scan(tables["warehouse_orders"]),
        gmv=F.max("total_amount"),
    )
    credits = aggregate_credits_by_order(
        get_guarantee_credits(window.scan(tables["wallet_transactions"]))
    )
    return (
        enriched_orders.groupBy("order_id")
        .agg(
            F.min("order_placed_at").alias("order_placed_time"),
            F.max("deadline").alias("end_edd_time"),
            *(
                F.max(name).alias(name)
                for name in ("shipments", "delivered_time", "gmv")
            ),
        )
        .join(_count_shipments_across_references(orders, shipments), "order_id", "left")
        .join(credits, "order_id", "left")
        .select(
            "order_id",
            "order_placed_time",
            "end_edd_time",
            coalesce("across_references", "shipments", lit(0)).alias("shipments"),
            "delivered_time",
            "gmv",
            matched_flag("credits").alias("wallet_credited"),
        )
    )


def _count_shipments_across_references(
    orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Count distinct shipments for orders with multiple references, which may share shipments.

    Other orders use their reference's pre-aggregated count, which avoids a shipment-level join.
    """
    order_references = orders.select("order_id", "reference_id").dropna().distinct()
    multi_reference_orders = (
        order_references.groupBy("order_id")
        .count()
        .filter("count > 1")
        .select("order_id")
    )
    return (
        join_distinct_orders_and_shipments(
            lookup_join(order_references, multi_reference_orders, "order_id", "inner"),
            shipments.select("reference_id", "shipment_id"),
        )
        .groupBy("order_id")
        .agg(count_distinct("shipment_id").alias("across_references"))
    )


def _join_order_shipments(tables: Tables, how: str) -> DataFrame:
    shipments = tables["shipments"].select(
        "reference_id", "shipment_id", "delivered_time"
    )
    orders = priority_orders(tables)
    return lookup_join(orders, shipments, "reference_id", how, rows_from=orders)
