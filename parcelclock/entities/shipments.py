"""Shipment predicates and order-level delivery promise outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from parcelclock.entities.orders import (
    get_order_key_columns,
    priority_orders,
    reported_orders,
    with_deadline,
)
from parcelclock.entities.tasks import recent_milestones
from parcelclock.functions.times import seconds_between
from parcelclock.operators.counting import count_distinct_by_group
from parcelclock.operators.joins import lookup_join
from parcelclock.sources import Lookback, Tables

# The status of a shipment whose address needs verification.
ADDRESS_VERIFICATION_STATUS = "VERIFY"


def is_cancelled_after_out_for_delivery() -> Column:
    """Whether a shipment was cancelled at or after its latest out-for-delivery time."""
    return col("shipment_cancellation_time") >= col("latest_ofd_time")


def has_wrong_address() -> Column:
    """Whether a shipment needs address verification or was rerouted."""
    return (col("shipment_status") == ADDRESS_VERIFICATION_STATUS) | (
        col("rerouted_flag") == 1
    )


def has_multiple_delivery_attempts() -> Column:
    """Whether a shipment went out for delivery more than once."""
    return col("latest_ofd_time") > col("first_ofd_time")


def reported_delivery_time() -> Column:
    """The delivery time that the report goes by: the rider's log, else the shipment table."""
    return coalesce("actual_delivered_time", "delivered_time")


def with_shipment_aggregates(
    orders: DataFrame, shipments: DataFrame, /, **aggs: Column
) -> DataFrame:
    """Aggregate shipments by ``reference_id`` and join the results to orders without fan-out."""
    summary = shipments.groupBy("reference_id").agg(
        *(c.alias(name) for name, c in aggs.items())
    )
    return lookup_join(
        orders,
        summary,
        "reference_id",
        unique=True,
        row_id=get_order_key_columns(orders),
    )


def get_promise_outcomes(tables: Tables) -> DataFrame:
    """Return all priority orders with their ``deadline`` and their shipments' ``last_delivery``."""
    orders = with_deadline(priority_orders(tables))
    return with_shipment_aggregates(
        orders, tables["shipments"], last_delivery=F.max("delivered_time")
    )


def get_reported_outcomes(tables: Tables, window: Lookback) -> DataFrame:
    """As ``promise_outcomes``, for the report's orders and by the report's delivery time."""
    shipments = lookup_join(
        window.scan(tables["shipments"]),
        recent_milestones(tables, window),
        "shipment_id",
        unique=True,
    )
    orders = with_deadline(reported_orders(tables, window))
    return with_shipment_aggregates(
        orders, shipments, last_delivery=F.max(reported_delivery_time())
    )


def is_breached() -> Column:
    """Whether the last delivery was after the deadline; null if either is missing."""
    return col("last_delivery") > col("deadline")


def count_outcomes(
    outcomes: DataFrame, by: Sequence[str], **extra_counts: Column
) -> DataFrame:
    """Count distinct ``orders`` per group, plus ``judged``, ``breached`` and any extra subsets."""
    breached = is_breached()
    return count_distinct_by_group(
        outcomes,
        by,
        "order_id",
        "orders",
        **extra_counts,
        judged=isnotnull(breached),
        breached=breached,
    )


def join_distinct_orders_and_shipments(
    orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Inner join on ``reference_id``, deduplicating both sides so duplicate rows cannot fan out."""
    return lookup_join(orders.distinct(), shipments.distinct(), "reference_id", "inner")


def compute_delivery_durations(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return the distinct positive ``seconds`` from placement to delivery, per order and shipment.

    ``extra_cols`` are additional priority order columns to include in the output.
    """
    orders = priority_orders(tables).select(
        "reference_id", "order_id", "order_placed_at", *extra_cols
    )
    deliveries = tables["shipments"].select(
        "reference_id", "shipment_id", "delivered_time"
    )
    seconds = seconds_between("order_placed_at", "delivered_time").alias("seconds")
    return (
        join_distinct_orders_and_shipments(orders, deliveries)
        .select("order_id", "shipment_id", *extra_cols, seconds)
        .filter("seconds > 0")
        .distinct()
    )
