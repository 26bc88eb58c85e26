"""Audits of the report's join keys."""

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from parcelclock.entities.orders import priority_orders
from parcelclock.entities.shipments import with_shipment_aggregates
from parcelclock.functions.flags import first_matching_label, zero_if_null
from parcelclock.functions.times import parse_timestamp
from parcelclock.operators.counting import count_distinct_by_group
from parcelclock.operators.joins import lookup_join
from parcelclock.operators.keys import (
    RepeatedKey,
    find_heavy_hitters,
    compute_key_stats,
)
from parcelclock.operators.unions import union_with_schema, union_all
from parcelclock.plans.report.layouts import detect_layout
from parcelclock.plans.report.lookups import ReportSources
from parcelclock.sources import DEFAULT_WINDOW, Lookback, Source, open_tables

# Key columns that have shown data skew, by table.
MONITORED_KEYS = {
    "task_logs": "task_id",
    "first_mile_logs": "lbn",
    "medicine_notes": "ucode",
    "order_facts": "partner_id",
}


def lookup_key_audit(
    spark: SparkSession,
    source: Source,
    window: Lookback = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Count null and duplicate keys in each report lookup. If ``strict``, raise on any duplicate."""
    tables = open_tables(spark, source)
    layout = detect_layout(tables, window)
    lookups = {
        "shipments.reference_id": window.scan(tables["shipments"]),
        "warehouse_orders.external_order_id": window.scan(tables["warehouse_orders"]),
        "customer_orders.order_id": layout.customers(),
        "child_orders.external_id": window.scan(tables["child_orders"]),
        "trip_tasks.shipment_id": layout.task_flags().filter("latest_task_flag = 1"),
        "partners.partner_id": tables["partners"],
    }
    key_stats = union_all(
        compute_key_stats(df, name.split(".")[1]).select(lit(name).alias("lookup"), "*")
        for name, df in lookups.items()
    )
    if strict and (failures := key_stats.filter("NOT is_unique").collect()):
        raise RepeatedKey(
            f"keys repeat in {', '.join(sorted(row.lookup for row in failures))}"
        )
    return key_stats


def report_fanout_audit(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Find orders duplicated by join fan-out in the report, with the match count for each source.

    Matches are counted per key and multiplied, so the expanded rows are never materialized.
    """
    report_sources = ReportSources(open_tables(spark, source), window)
    lookups = {
        "shipment_rows": report_sources.shipments(),
        "warehouse_rows": report_sources.warehouse(),
        "customer_rows": report_sources.customers(),
        "partner_rows": report_sources.partners(),
    }
    orders = report_sources.orders()
    for name, lookup in lookups.items():
        orders = _with_match_count(orders, lookup.rows, lookup.key, name)
    fanout = reduce(mul, (coalesce(name, lit(1)) for name in lookups))
    return (
        orders.groupBy("order_id")
        .agg(
            count("*").alias("fact_rows"),
            *(zero_if_null(F.max(name)).alias(name) for name in lookups),
            F.sum(fanout).alias("expanded_rows"),
        )
        .filter("expanded_rows > 1")
    )


def join_coverage_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count priority orders with a match in each related table, per partition date.

    A drop in coverage indicates a missed upstream load.
    """
    tables = open_tables(spark, source)
    shipments = _with_match_count(
        tables["shipments"], tables["trip_tasks"], "shipment_id", "tasks"
    )
    shipments = _with_match_count(shipments, tables["first_mile_logs"], "lbn", "scans")
    orders = _with_match_count(
        priority_orders(tables),
        tables["warehouse_orders"],
        "external_order_id",
        "records",
    )
    orders = with_shipment_aggregates(
        orders,
        shipments,
        shipments=count("*"),
        tasks=F.max("tasks"),
        scans=F.max("scans"),
    )
    return count_distinct_by_group(
        orders,
        ["dt"],
        "order_id",
        "orders",
        with_shipment=isnotnull("shipments"),
        with_task=isnotnull("tasks"),
        with_pickup=isnotnull("scans"),
        with_warehouse=isnotnull("records"),
        dangling_reference=isnotnull("reference_id") & isnull("shipments"),
    )


def latest_task_flag_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find shipments whose latest-task flag is set on no task, multiple tasks or the wrong task."""
    tasks = (
        open_tables(spark, source)["trip_tasks"]
        .filter(isnotnull("shipment_id"))
        .groupBy("shipment_id", "task_id")
        .agg(
            bool_or(col("latest_task_flag") == 1).alias("flagged"),
            F.max(parse_timestamp("created_on")).alias("created_at"),
        )
    )
    flagged_count = count_if("flagged")
    latest_task_id = F.max(struct("created_at", "task_id")).task_id
    findings = {
        "none_flagged": flagged_count == 0,
        "several_flagged": flagged_count > 1,
        "wrong_task": F.max(when(col("flagged"), col("task_id"))) != latest_task_id,
    }
    return (
        tasks.groupBy("shipment_id")
        .agg(
            count("*").alias("tasks"),
            flagged_count.alias("flagged_tasks"),
            latest_task_id.alias("latest_task_id"),
            first_matching_label(findings).alias("finding"),
        )
        .filter(isnotnull("finding"))
    )


def order_system_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count order IDs by their presence in the order fact table and the old and new order systems."""
    tables = open_tables(spark, source)
    old_system_orders = tables["customer_orders"].filter(
        isnotnull("is_priority_delivery")
    )
    tagged_order_ids = union_with_schema(
        "order_id string, seen string",
        (tables["order_facts"], {"seen": lit("in_facts")}),
        (old_system_orders, {"seen": lit("in_old")}),
        (tables["child_orders"], {"order_id": "external_id", "seen": lit("in_new")}),
    )
    presence_cols = ("in_facts", "in_old", "in_new")
    return (
        tagged_order_ids.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(*(bool_or(col("seen") == name).alias(name) for name in presence_cols))
        .groupBy(*presence_cols)
        .agg(count("*").alias("ids"), F.min("order_id").alias("first_id"))
    )


def approx_hot_join_keys(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find skewed join key values, such as the ID of a stuck task, using approximate counts."""
    tables = open_tables(spark, source)
    return union_all(
        find_heavy_hitters(tables[table], key, min_share).select(
            lit(f"{table}.{key}").alias("key_column"),
            col(key).cast("string").alias("key_value"),
            "estimated_rows",
            "total_rows",
        )
        for table, key in MONITORED_KEYS.items()
    )


def _with_match_count(
    df: DataFrame, lookup_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the number of ``lookup_df`` rows matching each row's join key, or null if none match."""
    return lookup_join(
        df, lookup_df.groupBy(key).agg(count("*").alias(output_col)), key, unique=True
    )
