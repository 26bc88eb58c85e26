"""Warehouse order filters and aggregates."""

from pyspark.sql import Column, DataFrame

from parcelclock.entities.orders import is_consumer_category, get_order_key_columns
from parcelclock.operators.joins import lookup_join
from parcelclock.sources import Lookback, Tables


def get_reported_warehouse_orders(tables: Tables, window: Lookback) -> DataFrame:
    """Return the report's warehouse rows: those in the window whose own category is not B2B."""
    return tables["warehouse_orders"].filter(
        window.covers("dt") & is_consumer_category()
    )


def with_warehouse_aggregates(
    orders: DataFrame, warehouse: DataFrame, /, **aggs: Column
) -> DataFrame:
    """Aggregate warehouse rows by ``external_order_id`` and join them to orders without fan-out."""
    summary = warehouse.groupBy("external_order_id").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    key_cols = get_order_key_columns(orders)
    return lookup_join(
        orders, summary, "external_order_id", unique=True, row_id=key_cols
    )
