"""Analyses of stock shortages and unnecessary just-in-time (JIT) procurement."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    size,
    when,
)

from parcelclock.entities.orders import is_new_system, priority_orders, text_order_id
from parcelclock.entities.stock import (
    all_available,
    join_notes_with_stock_checks,
    is_in_stock,
    compute_new_system_availability,
    old_order_availability,
    distinct_product_ids,
    in_stock_product_ids,
)
from parcelclock.entities.warehouse import with_warehouse_aggregates
from parcelclock.functions.flags import ratio
from parcelclock.functions.times import day_of
from parcelclock.operators.counting import count_distinct_by_group
from parcelclock.operators.joins import lookup_join
from parcelclock.operators.ranking import get_top_n_per_group
from parcelclock.operators.unions import union_all
from parcelclock.sources import Source, Tables, open_tables


def green_to_jit_by_partner(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of fully stocked (green) orders procured JIT, per supplying partner."""
    tables = open_tables(spark, source)
    old_availability = old_order_availability(tables).select(
        text_order_id(), all_available().alias("old")
    )
    new_availability = compute_new_system_availability(tables["child_orders"]).select(
        col("external_id").alias("order_id"), all_available().alias("new")
    )
    availability = (
        union_all([old_availability, new_availability])
        .groupBy("order_id")
        .agg(bool_or("old").alias("old"), bool_or("new").alias("new"))
    )
    is_fully_stocked = when(is_new_system(), col("new")).otherwise(col("old"))
    return count_distinct_by_group(
        lookup_join(priority_orders(tables), availability, "order_id", unique=True),
        ["partner_id"],
        "order_id",
        "orders",
        green=is_fully_stocked,
        green_to_jit=is_fully_stocked & (col("is_jit") == 1),
    ).withColumn("green_to_jit_rate", ratio("green_to_jit", "green"))


def top_unavailable_products(
    spark: SparkSession, source: Source, limit: int = 50
) -> DataFrame:
    """Return the products that were out of stock for the most orders in each order system.

    ``sole_cause`` counts the orders in which no other product was out of stock.
    """
    tables = open_tables(spark, source)
    count_cols = ("orders", "short_orders", "sole_cause")
    shortages = (
        union_all(
            [_get_old_system_shortages(tables), _get_new_system_shortages(tables)]
        )
        .groupBy("order_system", "product")
        .agg(*(count_if(name).alias(name) for name in count_cols))
        .filter("short_orders > 0")
    )
    sort_cols = [desc("short_orders"), "product"]
    return get_top_n_per_group(
        shortages, ["order_system"], sort_cols, limit, "product_rank"
    ).select("order_system", "product_rank", "product", *count_cols)


def _get_old_system_shortages(tables: Tables) -> DataFrame:
    """Return one row per order and product, plus a ``sole_cause`` row per order with a shortage."""
    notes = tables["medicine_notes"].filter(isnotnull("order_id") & isnotnull("ucode"))
    order_lines = (
        join_notes_with_stock_checks(notes, tables["quantity_logs"])
        .groupBy("order_id", col("ucode").alias("product"))
        .agg(lit(True).alias("orders"), (~bool_or("in_stock")).alias("short_orders"))
    )
    sole_causes = (
        order_lines.filter("short_orders")
        .groupBy("order_id")
        .agg(F.min("product").alias("product"), (count("*") == 1).alias("sole_cause"))
    )
    return union_all([order_lines, sole_causes]).withColumn("order_system", lit("old"))


def _get_new_system_shortages(tables: Tables) -> DataFrame:
    """Return one row of shortage flags per child order and product."""
    is_out_of_stock = ~array_contains("stocked", col("item_id"))
    return (
        tables["child_orders"]
        .withColumns(
            {
                "held": distinct_product_ids("order_items"),
                "stocked": in_stock_product_ids("order_items"),
            }
        )
        .withColumn("item_id", explode("held"))
        .select(
            lit("new").alias("order_system"),
            col("item_id").cast("string").alias("product"),
            lit(True).alias("orders"),
            is_out_of_stock.alias("short_orders"),
            (is_out_of_stock & (size("held") - size("stocked") == 1)).alias(
                "sole_cause"
            ),
        )
    )


def availability_at_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Count each old-system order's products in stock when it became billable and at any time."""
    tables = open_tables(spark, source)
    billing_times = (
        with_warehouse_aggregates(
            tables["order_facts"],
            tables["warehouse_orders"],
            billable=F.min("min_ready_for_billing_time"),
        )
        .filter(isnotnull("billable"))
        .groupBy(col("order_id").alias("order_key"))
        .agg(F.min("billable").alias("billing_time"))
    )
    notes = tables["medicine_notes"].select(
        col("id").alias("medicine_notes_id"),
        "order_id",
        "ucode",
        text_order_id().alias("order_key"),
    )
    billed_notes = lookup_join(notes, billing_times, "order_key", "inner")

    pre_billing_time = when(col("logged_at") <= col("billing_time"), col("logged_at"))
    stock_checks = tables["quantity_logs"]
    order_lines = (
        lookup_join(
            stock_checks,
            billed_notes,
            "medicine_notes_id",
            "inner",
            rows_from=stock_checks,
        )
        .groupBy("medicine_notes_id", "order_id", "billing_time", "ucode")
        .agg(
            bool_or(is_in_stock()).alias("ever"),
            (
                F.max(when(is_in_stock(), pre_billing_time)) == F.max(pre_billing_time)
            ).alias("at_billing"),
        )
    )
    return count_distinct_by_group(
        order_lines,
        ["order_id", "billing_time"],
        "ucode",
        "total_ucodes",
        green_ever="ever",
        green_at_billing="at_billing",
    )


def stockout_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find each product's streaks of days on which more than half of its stock checks failed.

    Days without checks do not end a streak. Checks are aggregated to one row per product and
    day before the window sort.
    """
    tables = open_tables(spark, source)
    stock_checks = (
        tables["quantity_logs"]
        .filter("logged_at IS NOT NULL AND availability IN (0, 1)")
        .selectExpr("medicine_notes_id AS id", "logged_at", "availability")
        .distinct()
    )
    notes = tables["medicine_notes"].filter(isnotnull("ucode")).select("id", "ucode")
    failed_count = count_if(~is_in_stock())
    daily_checks = (
        lookup_join(stock_checks, notes, "id", "inner")
        .groupBy("ucode", day_of("logged_at").alias("day"))
        .agg(
            failed_count.alias("failed"), (failed_count * 2 > count("*")).alias("short")
        )
    )
    product_window = Window.partitionBy("ucode").orderBy("day")
    return (
        daily_checks.withColumns(
            {
                "recoveries": count_if(~col("short")).over(product_window),
                "is_last": isnull(lead("day").over(product_window)),
            }
        )
        .filter("short")
        .groupBy("ucode", "recoveries")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("short_days"),
            F.sum("failed").alias("failed_checks"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("recoveries")
    )
