"""Order- and shipment-level detail on breached delivery promises, for follow-up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from parcelclock.entities.orders import priority_orders, with_deadline
from parcelclock.entities.shipments import (
    join_distinct_orders_and_shipments,
    is_breached,
    get_promise_outcomes,
)
from parcelclock.entities.warehouse import with_warehouse_aggregates
from parcelclock.functions.flags import first_matching_label
from parcelclock.functions.times import seconds_between
from parcelclock.operators.ranking import get_top_n_per_group
from parcelclock.sources import Source, open_tables

# Order stages in sequence, mapped to their end timestamp columns. The last mile follows them.
_STAGE_END_COLUMNS = {
    "placement": "order_placed_at",
    "picker_wait": "picker_assigned",
    "packing": "max_rfd_time",
    "first_mile": "first_mile_out_time_forward",
    "mid_mile": "first_ofd_time",
}


def breach_stage_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stage in which each late shipment missed its deadline, and its delivery delay."""
    tables = open_tables(spark, source)
    orders = with_deadline(priority_orders(tables)).select(
        "reference_id",
        "order_id",
        "external_order_id",
        "deadline",
        "order_placed_at",
        "max_rfd_time",
    )
    shipments = tables["shipments"].select(
        "reference_id",
        "shipment_id",
        "first_mile_out_time_forward",
        "first_ofd_time",
        "delivered_time",
    )
    late_shipments = with_warehouse_aggregates(
        join_distinct_orders_and_shipments(orders, shipments).filter(
            "delivered_time > deadline"
        ),
        tables["warehouse_orders"],
        picker_assigned=F.min("min_task_assigned_time"),
    )
    ended_after_deadline = {
        stage: col(end) > col("deadline") for stage, end in _STAGE_END_COLUMNS.items()
    }
    return late_shipments.select(
        "order_id",
        "shipment_id",
        "deadline",
        first_matching_label(ended_after_deadline, "last_mile").alias("stage"),
        seconds_between("deadline", "delivered_time").alias("seconds_late"),
    ).distinct()


def breach_audit_sample(
    spark: SparkSession, source: Source, size: int = 20, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of breached orders, stratified by city, with sampling weights.

    Orders are selected by a seeded hash, so the sample does not depend on row order or partitioning.
    """
    # Wrap the city in a struct so that a null city still matches in the join.
    city = struct("delivery_city_name").alias("city")
    outcomes = get_promise_outcomes(open_tables(spark, source))
    breached_orders = outcomes.filter(is_breached()).select(city, "order_id").distinct()
    sample_hash = xxhash64(lit(seed), "city", "order_id")
    population = col("breached_orders")
    return (
        get_top_n_per_group(
            breached_orders, ["city"], [sample_hash, "order_id"], size, "draw"
        )
        .join(
            breached_orders.groupBy("city").agg(count("*").alias("breached_orders")),
            "city",
        )
        .select("city.*", "order_id", population)
        .withColumn("weight", population / least(population, lit(size)))
    )
