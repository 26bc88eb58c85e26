"""Order flow metrics and stage durations from placement to delivery."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    grouping,
    isnotnull,
    lead,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    trunc,
    when,
)

from parcelclock.entities.orders import CITY, priority_orders, with_deadline
from parcelclock.entities.shipments import (
    is_cancelled_after_out_for_delivery,
    compute_delivery_durations,
    has_wrong_address,
    has_multiple_delivery_attempts,
    with_shipment_aggregates,
)
from parcelclock.entities.warehouse import with_warehouse_aggregates
from parcelclock.functions.flags import ratio
from parcelclock.functions.times import (
    HOUR_SECONDS,
    exact_seconds_between,
    seconds_between,
    week_start,
)
from parcelclock.operators.joins import lookup_join
from parcelclock.operators.percentiles import compute_exact_percentiles
from parcelclock.sources import DEFAULT_WINDOW, Lookback, Source, open_tables

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Map each funnel step to the timestamp column that records it. Step 1 is order placement.
_WAREHOUSE_STEPS = {2: "min_task_assigned_time", 3: "min_store_invoice_generated_time"}
_SHIPMENT_STEPS = {
    4: "first_mile_out_time_forward",
    5: "first_ofd_time",
    6: "delivered_time",
}

_WAREHOUSE_STAGES = {
    "picker_wait": ("min_task_created_time", "min_task_assigned_time"),
    "billing": ("min_task_assigned_time", "min_store_invoice_generated_time"),
    "ready": ("min_task_created_time", "max_rfd_time"),
}


def fulfilment_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders placed, picked, billed, dispatched, out for delivery and delivered, per week.

    An order that reached a later step counts towards all earlier steps, even if they were not recorded.
    """
    tables = open_tables(spark, source)

    def get_max_step(steps: dict[int, str]) -> Column:
        return F.max(
            greatest(
                *(when(isnotnull(time_col), step) for step, time_col in steps.items())
            )
        )

    orders = priority_orders(tables).filter(isnotnull("order_placed_at"))
    orders = with_warehouse_aggregates(
        orders, tables["warehouse_orders"], picked=get_max_step(_WAREHOUSE_STEPS)
    )
    orders = with_shipment_aggregates(
        orders, tables["shipments"], shipped=get_max_step(_SHIPMENT_STEPS)
    )
    order_progress = orders.groupBy("order_id").agg(
        week_start(F.min("order_placed_at")).alias("week_start"),
        F.max(coalesce("shipped", "picked", lit(1))).alias("reached"),
    )
    step_counts = [
        count_if(col("reached") >= step)
        for step in (1, *_WAREHOUSE_STEPS, *_SHIPMENT_STEPS)
    ]
    return (
        order_progress.groupBy("week_start")
        .agg(array(step_counts).alias("funnel"))
        .select("*", posexplode("funnel").alias("place", "orders"))
        .select(
            "week_start",
            (col("place") + 1).alias("step"),
            "orders",
            ratio("orders", get("funnel", col("place") - 1)).alias("conversion"),
        )
    )


def open_orders_by_hour(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Count open and overdue orders per city at each hour boundary in the window.

    Each order emits three deltas, regardless of how long it stays open. The backlog is their
    running sum, computed over at most one row per city and hour.
    """
    tables = open_tables(spark, source)
    first_hour = lit(window.start).cast("timestamp_ntz")
    total_hours = (window.days + 1) * 24

    def to_hour_offset(timestamp: Column) -> Column:
        return (
            exact_seconds_between(first_hour, timestamp).cast("double") / HOUR_SECONDS
        )

    orders = with_shipment_aggregates(
        with_deadline(priority_orders(tables)).filter(isnotnull(CITY)),
        tables["shipments"],
        first_delivery=F.min("delivered_time"),
    )
    closed_at = F.min(least("min_cancelled_time", "first_delivery"))
    open_intervals = (
        orders.groupBy(CITY, "order_id")
        .agg(
            ceil(to_hour_offset(F.min("order_placed_at"))).alias("opens"),
            (floor(to_hour_offset(F.max("deadline"))) + 1).alias("overdue"),
            least(ceil(to_hour_offset(closed_at)), lit(total_hours)).alias("closes"),
        )
        .filter("opens < closes AND closes > 0")
        .withColumn("opens", greatest("opens", lit(0)))
        .withColumn("overdue", greatest("opens", least("overdue", "closes")))
    )
    hourly_deltas = (
        open_intervals.selectExpr(
            CITY,
            "stack(3, opens, 1, 0, overdue, 0, 1, closes, -1, -1) AS (hour, opened, expired)",
        )
        .groupBy(CITY, "hour")
        .agg(F.sum("opened").alias("opened"), F.sum("expired").alias("expired"))
    )
    city_window = Window.partitionBy(CITY).orderBy("hour")
    return (
        hourly_deltas.select(
            CITY,
            "hour",
            (lead("hour").over(city_window) - 1).alias("until"),
            F.sum("opened").over(city_window).alias("open_orders"),
            F.sum("expired").over(city_window).alias("overdue_orders"),
        )
        .filter("open_orders > 0")
        .withColumn("hour", explode(sequence("hour", "until")))
        .select(
            CITY,
            (first_hour + col("hour") * lit(timedelta(hours=1))).alias("hour_mark"),
            "open_orders",
            "overdue_orders",
        )
    )


def warehouse_stage_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean and exact percentile durations in minutes per warehouse stage and partner."""
    tables = open_tables(spark, source)
    suppliers = (
        priority_orders(tables).select("external_order_id", "partner_id").dropna()
    )
    warehouse_orders = tables["warehouse_orders"].distinct()
    durations = (
        lookup_join(
            warehouse_orders, suppliers.distinct(), "external_order_id", "inner"
        )
        .withColumns(
            {
                stage: seconds_between(*time_cols)
                for stage, time_cols in _WAREHOUSE_STAGES.items()
            }
        )
        .unpivot("partner_id", list(_WAREHOUSE_STAGES), "stage", "seconds")
        .filter("seconds >= 0")
    )
    return compute_exact_percentiles(
        durations, ["partner_id", "stage"], "seconds", PERCENTILES
    ).select(
        "partner_id",
        "stage",
        col("count").alias("durations"),
        (col("mean") / 60).alias("mean_minutes"),
        *((col(name) / 60).alias(name) for name in PERCENTILES),
    )


def approx_turnaround_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2_000
) -> DataFrame:
    """Compute approximate percentiles of minutes from placement to delivery, per city and overall.

    The relative rank error is at most about ``1 / accuracy``.
    """
    durations = compute_delivery_durations(open_tables(spark, source), CITY)
    estimates = percentile_approx(
        col("seconds") / 60, list(PERCENTILES.values()), accuracy
    )
    return (
        durations.rollup(CITY)
        .agg(
            (grouping(CITY) == 1).alias("all_cities"),
            count("*").alias("deliveries"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
        .filter("deliveries > 0")
        .select("all_cities", CITY, "deliveries", *PERCENTILES)
    )


def courier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate deliveries, reattempts, exceptions and mean last-mile minutes per courier and month."""
    event_conditions = {
        "delivered": isnotnull("delivered_time"),
        "reattempted": has_multiple_delivery_attempts(),
        "cancelled_after_ofd": is_cancelled_after_out_for_delivery(),
        "wrong_pincode": has_wrong_address(),
        "customer_delayed": col("is_cust_logistics_delay") == 1,
    }
    seconds = col("seconds")
    return (
        open_tables(spark, source)["shipments"]
        .groupBy("partner", trunc("dt", "month").alias("month_start"), "shipment_id")
        .agg(
            *(
                bool_or(condition).alias(name)
                for name, condition in event_conditions.items()
            ),
            seconds_between(F.min("first_ofd_time"), F.min("delivered_time")).alias(
                "seconds"
            ),
        )
        .groupBy("partner", "month_start")
        .agg(
            count("*").alias("shipments"),
            *(count_if(name).alias(name) for name in event_conditions),
            (avg(when(seconds >= 0, seconds)) / 60).alias("mean_last_mile_minutes"),
        )
    )
