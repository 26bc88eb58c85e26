"""Product availability per order in the old and new order systems. "Green" means in stock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count_if,
    size,
    when,
)

from parcelclock.functions import ColumnOrName, to_column
from parcelclock.functions.flags import flag
from parcelclock.operators.counting import count_distinct_by_group
from parcelclock.sources import Lookback, Tables

# The status of a new-system item that needs no procurement.
IN_STOCK = "IN_STOCK"


def is_in_stock() -> Column:
    """Whether a stock check reported the product as available."""
    return col("availability") == 1


def all_available() -> Column:
    """Whether all products are in stock. True for zero products; null if a count is missing."""
    return col("green_ucodes") == col("total_ucodes")


def join_notes_with_stock_checks(notes: DataFrame, checks: DataFrame) -> DataFrame:
    """Inner join old-system order lines to stock checks; ``in_stock`` is true if any passed."""
    stock_status = checks.groupBy(col("medicine_notes_id").alias("id")).agg(
        (count_if(is_in_stock()) > 0).alias("in_stock")
    )
    return notes.select("id", "order_id", "ucode").join(stock_status, "id")


def count_available_products(lines: DataFrame) -> DataFrame:
    """Count distinct products per order, both in total and with at least one ``in_stock`` line."""
    return count_distinct_by_group(
        lines, ["order_id"], "ucode", "total_ucodes", green_ucodes="in_stock"
    )


def old_order_availability(tables: Tables, window: Lookback | None = None) -> DataFrame:
    """Return product counts per old-system order with a stock check, optionally within a window."""
    notes = tables["medicine_notes"]
    checks = tables["quantity_logs"]
    if window:
        notes = window.scan(notes)
        checks = window.scan(checks)
    return count_available_products(join_notes_with_stock_checks(notes, checks))


def distinct_product_ids(items: ColumnOrName) -> Column:
    """Return the distinct non-null product ids in a new-system item array."""
    return array_distinct(array_compact(to_column(items).item_id))


def in_stock_product_ids(items: ColumnOrName) -> Column:
    """Return the distinct product ids with at least one in-stock element in an item array."""
    return distinct_product_ids(
        F.filter(items, lambda item: item.fulfilability == IN_STOCK)
    )


def compute_new_system_availability(
    child_orders: DataFrame, window: Lookback | None = None
) -> DataFrame:
    """Compute product counts from each child order's item array, avoiding a shuffle.

    The window filters on each item's own ``dt``, not the row's. Both counts are null for a child
    order with no items in the window.
    """
    item_filter = (
        (lambda item: window.covers(item.dt))
        if window
        else (lambda item: item.isNotNull())
    )
    has_items = size("items") > 0
    return (
        child_orders.select(
            "id", "external_id", F.filter("order_items", item_filter).alias("items")
        )
        .select(
            "id",
            "external_id",
            when(has_items, size(distinct_product_ids("items")))
            .cast("bigint")
            .alias("total_ucodes"),
            when(has_items, size(in_stock_product_ids("items")))
            .cast("bigint")
            .alias("green_ucodes"),
        )
        .withColumn("all_green_flag", flag(all_available()))
    )
