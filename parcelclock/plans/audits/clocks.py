"""Audits of event timestamps and partition dates in the source tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, isnull, lit

from parcelclock.entities.shipments import with_shipment_aggregates
from parcelclock.entities.tasks import (
    get_closing_logs,
    shipment_milestones,
    get_shipment_tasks,
)
from parcelclock.entities.warehouse import with_warehouse_aggregates
from parcelclock.functions.flags import first_matching_label
from parcelclock.functions.times import (
    LOCAL_OFFSET_MINUTES,
    day_of,
    exact_seconds_between,
    parse_timestamp,
    seconds_between,
    to_local,
)
from parcelclock.operators.unions import union_all
from parcelclock.sources import DEFAULT_WINDOW, Lookback, Source, Tables, open_tables


def lookback_window_audit(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Count each source's rows in the lookback window by partition date, stored time and local time."""
    dt_in_window = window.covers("dt")
    local_time_in_window = window.covers("local_time")
    count_exprs = [
        count("*").alias("row_count"),
        count_if(isnull("stored_time")).alias("no_time"),
        count_if(dt_in_window).alias("by_dt"),
        count_if(window.covers("stored_time")).alias("by_stored_time"),
        count_if(local_time_in_window).alias("by_local_time"),
        count_if(dt_in_window & ~local_time_in_window).alias("dt_only"),
        count_if(local_time_in_window & ~dt_in_window).alias("time_only"),
    ]
    return union_all(
        events.agg(lit(name).alias("source_table"), *count_exprs)
        for name, events in _get_event_times(open_tables(spark, source)).items()
    )


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count each source's rows by days from event to partition date, with the cumulative share."""
    days_late = datediff("dt", day_of("local_time")).alias("days_late")
    delays = union_all(
        events.select(lit(name).alias("source_table"), days_late)
        for name, events in _get_event_times(open_tables(spark, source)).items()
    )
    table_window = Window.partitionBy("source_table")
    row_total = F.sum("row_count")
    return (
        delays.groupBy("source_table", "days_late")
        .agg(count("days_late").alias("row_count"))
        .filter("row_count > 0")
        .withColumn(
            "cumulative_share",
            row_total.over(table_window.orderBy("days_late"))
            / row_total.over(table_window),
        )
    )


def milestone_order_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders with out-of-sequence milestones and the largest gap in seconds for each check.

    The largest gap depends only on each side's min or max, so both are aggregated before the join.
    """
    tables = open_tables(spark, source)
    gap_seconds = exact_seconds_between
    orders = with_warehouse_aggregates(
        tables["order_facts"],
        tables["warehouse_orders"],
        task_created=F.min("min_task_created_time"),
        assigned_early=F.max(
            gap_seconds("min_task_assigned_time", "min_task_created_time")
        ),
    )
    orders = with_shipment_aggregates(
        orders,
        tables["shipments"],
        dispatched=F.min("first_mile_out_time_forward"),
        delivered=F.min("delivered_time"),
        delivered_early=F.max(gap_seconds("delivered_time", "first_ofd_time")),
    )
    checks = {
        "task_before_placed": gap_seconds("task_created", "order_placed_at"),
        "assigned_before_created": col("assigned_early"),
        "dispatch_before_ready": gap_seconds("dispatched", "max_rfd_time"),
        "delivered_before_out": col("delivered_early"),
        "delivered_before_placed": gap_seconds("delivered", "order_placed_at"),
    }
    return (
        orders.withColumns(checks)
        .unpivot("order_id", list(checks), "check_name", "seconds")
        .filter("seconds > 0")
        .groupBy("order_id", "check_name")
        .agg(F.max("seconds").cast("double").alias("worst_seconds"))
    )


def delivery_time_disagreement(
    spark: SparkSession, source: Source, tolerance_seconds: int = 60
) -> DataFrame:
    """Shipments whose delivery time differs between the rider's log and the shipment table.

    A gap of exactly the distance between UTC and local time is called a clock shift.
    """
    tables = open_tables(spark, source)
    log_times = shipment_milestones(
        get_shipment_tasks(tables), get_closing_logs(tables["task_logs"]), how="inner"
    ).selectExpr("shipment_id", "actual_delivered_time AS log_time")
    shipment_times = (
        tables["shipments"]
        .groupBy("shipment_id")
        .agg(F.min("delivered_time").alias("model_time"))
    )
    abs_gap_seconds = F.abs("gap_seconds")
    findings = {
        "log_only": isnotnull("log_time") & isnull("model_time"),
        "model_only": isnull("log_time") & isnotnull("model_time"),
        "clock_shift": abs_gap_seconds == LOCAL_OFFSET_MINUTES * 60,
        "differs": abs_gap_seconds > tolerance_seconds,
    }
    return (
        log_times.join(shipment_times, "shipment_id", "full")
        .withColumn("gap_seconds", seconds_between("log_time", "model_time"))
        .withColumn("finding", first_matching_label(findings))
        .filter(isnotnull("finding"))
    )


def _get_event_times(tables: Tables) -> dict[str, DataFrame]:
    """Return ``dt``, ``stored_time`` and ``local_time`` for each source that has an event time."""
    utc_time_spec = (parse_timestamp("created_on"), LOCAL_OFFSET_MINUTES)
    time_specs = {
        "task_logs": utc_time_spec,
        "trip_tasks": utc_time_spec,
        "first_mile_logs": utc_time_spec,
        "medicine_notes": (parse_timestamp("create_time"), 0),
        "order_facts": (col("order_placed_at"), 0),
    }
    return {
        name: tables[name]
        .select("dt", event_time.alias("stored_time"))
        .withColumn("local_time", to_local("stored_time", offset_minutes))
        for name, (event_time, offset_minutes) in time_specs.items()
    }
