"""Loss analyses: late order cancellations and cold chain exposure of refrigerated medicine."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, isnotnull, when

from parcelclock.entities.orders import priority_orders, with_deadline
from parcelclock.entities.shipments import (
    reported_delivery_time,
    with_shipment_aggregates,
)
from parcelclock.entities.tasks import (
    get_closing_logs,
    shipment_milestones,
    get_shipment_tasks,
)
from parcelclock.entities.warehouse import with_warehouse_aggregates
from parcelclock.functions.flags import first_matching_label
from parcelclock.functions.times import day_of, seconds_between, week_start
from parcelclock.operators.joins import lookup_join
from parcelclock.sources import Source, open_tables


def cancellation_stages(spark: SparkSession, source: Source) -> DataFrame:
    """Count cancelled priority orders by week and stage reached, including how many were overdue.

    The later the stage, the more work a cancellation wastes. An order that was already past its
    deadline was probably cancelled because of the delay.
    """
    tables = open_tables(spark, source)
    cancelled_orders = with_deadline(priority_orders(tables)).filter(
        isnotnull("min_cancelled_time")
    )
    cancelled_orders = with_warehouse_aggregates(
        cancelled_orders,
        tables["warehouse_orders"],
        picking=F.min("min_task_assigned_time"),
        billed=F.min("min_store_invoice_generated_time"),
    )
    cancelled_orders = with_shipment_aggregates(
        cancelled_orders,
        tables["shipments"],
        dispatched=F.min("first_mile_out_time_forward"),
        out_for_delivery=F.min("first_ofd_time"),
    )
    cancelled_at = F.min("min_cancelled_time")
    stages_latest_first = ("out_for_delivery", "dispatched", "billed", "picking")
    stage_reached = {
        stage: F.min(stage) <= cancelled_at for stage in stages_latest_first
    }
    weekly_total = F.sum("orders").over(Window.partitionBy("week_start"))
    return (
        cancelled_orders.groupBy("order_id")
        .agg(
            week_start(cancelled_at).alias("week_start"),
            first_matching_label(stage_reached, "placed").alias("stage"),
            (cancelled_at > F.max("deadline")).alias("overdue"),
        )
        .groupBy("week_start", "stage")
        .agg(count("*").alias("orders"), count_if("overdue").alias("overdue"))
        .withColumn("week_share", col("orders") / weekly_total)
    )


def cold_chain_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute time out of cold storage for refrigerated priority parcels, by courier and week.

    Exposure runs from first dispatch to delivery, taken from the rider log with the shipment table
    as a fallback. Every dispatched or delivered parcel is counted either as ``timed`` or under the
    reason its exposure cannot be measured. Ice packs are designed to last one day, so timed parcels
    in transit ``overnight`` are also reported.
    """
    tables = open_tables(spark, source)
    refrigerated_orders = (
        priority_orders(tables)
        .filter("refrigeration_flag = 1")
        .select("reference_id")
        .distinct()
    )
    parcels = lookup_join(
        tables["shipments"], refrigerated_orders, "reference_id", "inner"
    )
    milestones = shipment_milestones(
        get_shipment_tasks(tables), get_closing_logs(tables["task_logs"]), "inner"
    )
    dispatched_at = col("left_at")
    delivered_at = col("arrived_at")
    transit_seconds = seconds_between(dispatched_at, delivered_at)
    exposure_seconds = when(transit_seconds >= 0, transit_seconds)
    return (
        lookup_join(parcels, milestones, "shipment_id", unique=True)
        .groupBy("partner", "shipment_id")
        .agg(
            F.min("first_mile_out_time_forward").alias("left_at"),
            F.min(reported_delivery_time()).alias("arrived_at"),
        )
        .filter(dispatched_at.isNotNull() | delivered_at.isNotNull())
        .groupBy(
            "partner",
            week_start(coalesce(dispatched_at, delivered_at)).alias("week_start"),
        )
        .agg(
            count("*").alias("parcels"),
            count_if(delivered_at.isNull()).alias("never_arrived"),
            count_if(transit_seconds < 0).alias("negative_span"),
            count_if(dispatched_at.isNull()).alias("dispatch_unknown"),
            count(exposure_seconds).alias("timed"),
            count_if(day_of(delivered_at) > day_of(dispatched_at)).alias("overnight"),
            (avg(exposure_seconds) / 60).alias("mean_minutes"),
            (F.max(exposure_seconds) / 60).alias("max_minutes"),
        )
    )
