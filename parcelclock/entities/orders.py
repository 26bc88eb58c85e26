"""Order filters and promised delivery deadlines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from parcelclock.functions.flags import null_safe_not_in
from parcelclock.functions.promises import end_of_day_deadline
from parcelclock.sources import Lookback, Tables

# Consumer sales channels, B2B order categories, and the new system's order_source value.
CONSUMER_CLIENTS = ("PE", "MP", "MP-OTC", "MP-MARG")
TRADE_CATEGORIES = ("B2B_CD", "B2B2B_CD")
NEW_SYSTEM_SOURCE = "PRODUCT_OMS"

# Orders have three city columns; this is the one used as the grouping key.
CITY = "delivery_city_name"


def is_priority() -> Column:
    """Whether an order was sold with priority delivery."""
    return col("flash_priority_delivery_flag") == 1


def is_consumer_category() -> Column:
    """Whether an order or warehouse row has a non-B2B category. True for a null category."""
    return null_safe_not_in("order_category", TRADE_CATEGORIES)


def is_new_system() -> Column:
    """Whether an order row comes from the new order system."""
    return col("order_source") == NEW_SYSTEM_SOURCE


def text_order_id() -> Column:
    """Cast a numeric old-system ``order_id`` to string to match the order table's key."""
    return col("order_id").cast("string").alias("order_id")


def get_order_key_columns(df: DataFrame) -> list[str]:
    """Return ``["order_id"]``, the non-null row key, or an empty list if ``df`` lacks it."""
    return [name for name in df.columns if name == "order_id"]


def reported_orders(tables: Tables, window: Lookback) -> DataFrame:
    """Return the report's base rows: consumer priority orders with ``dt`` in the window."""
    is_consumer = col("mercury_client").isin(*CONSUMER_CLIENTS) & is_consumer_category()
    return tables["order_facts"].filter(
        window.covers("dt") & is_priority() & is_consumer
    )


def priority_orders(tables: Tables) -> DataFrame:
    """Return all priority order rows, regardless of date, channel or category."""
    return tables["order_facts"].filter(is_priority())


def with_deadline(orders: DataFrame) -> DataFrame:
    """Add a ``deadline`` column derived from the committed delivery time."""
    return orders.withColumn(
        "deadline", end_of_day_deadline("committed_expected_delivery_date")
    )
