"""A common interface over the two storage layouts for order details.

The nested layout embeds calls, charges, cashback and items in the order row. The flat layout stores
each in a separate table, as exported by the source databases. Both produce the same report.
"""

from abc import ABC, abstractmethod
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, inline, when

from parcelclock.entities.money import (
    BREACH_OFFER_TYPE,
    PRIORITY_FEE_TYPE,
    breach_offers,
    priority_fees,
)
from parcelclock.entities.stock import (
    IN_STOCK,
    all_available,
    compute_new_system_availability,
)
from parcelclock.functions.flags import flag
from parcelclock.operators.counting import count_distinct_by_group
from parcelclock.operators.joins import JoinSkew, lookup_join
from parcelclock.plans.report.profile import SourceProfile
from parcelclock.sources import Lookback, Tables

# Identifies child orders created in the new system rather than migrated to it.
NATIVE_CHILD_FLAG = "New_OMS"

_CALL_FLAGS = ("is_draft_order", "is_teleconsult_order")


class Layout(ABC):
    """Interface for reading flattened old- and new-system order data for a lookback window."""

    def __init__(self, tables: Tables, window: Lookback):
        self.tables, self.window = tables, window
        self.profile = SourceProfile(tables, window)

    def hot(self, table: str, key: str) -> Counter:
        """Return a column's hot keys from a flat table, or from its parent table when nested."""
        return self.profile.hot(self._home_of(table), key)

    def hot_orders(self, old_table: str) -> Counter:
        """Return the hot order ids across child orders and the given old-system flat table."""
        old_table_key = (self._home_of(old_table), "order_id")
        return self.profile.hot_order_ids(
            old_table_key, ("child_orders", "external_id")
        )

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return the customer segment at each checkout, keyed by ``order_id``."""

    @abstractmethod
    def old_calls(self) -> DataFrame:
        """Return old-system orders with their priority flag and confirmation call."""

    @abstractmethod
    def old_charges(self) -> DataFrame:
        """Return old-system priority charges, filtered by creation date instead of partition date."""

    @abstractmethod
    def old_cashbacks(self) -> DataFrame:
        """Return old-system cashback, with the amount as a string."""

    @abstractmethod
    def new_calls(self) -> DataFrame:
        """Return child orders with their confirmation call. Flags are null for migrated orders."""

    @abstractmethod
    def new_fees(self) -> DataFrame:
        """Return one row per child order and priority ``fee`` (null if there is none)."""

    @abstractmethod
    def new_offers(self) -> DataFrame:
        """Return one row per child order and breach ``cashback`` offer (null if there is none)."""

    @abstractmethod
    def new_stock(self) -> DataFrame:
        """Return child orders from any partition with the ``all_green_flag`` of their recent items."""

    @abstractmethod
    def task_flags(self) -> DataFrame:
        """Return delivery tasks with their shipment, trip and ``latest_task_flag``."""

    def _home_of(self, table: str) -> str:
        return table

    def _table(self, name: str) -> DataFrame:
        return self.window.filed(self.tables[name])

    def _recent(self, name: str) -> DataFrame:
        return self.window.scan(self.tables[name]).drop("dt")


class NestedLayout(Layout):
    """Layout that stores details as arrays and columns on the order row, so no joins are needed."""

    def customers(self) -> DataFrame:
        return self._recent("customer_orders")

    def old_calls(self) -> DataFrame:
        return self._recent("customer_orders")

    def old_charges(self) -> DataFrame:
        return self.window.scan(self._checkout_list("charges"), by="created_at")

    def old_cashbacks(self) -> DataFrame:
        return self.window.scan(self._checkout_list("cashbacks"))

    def new_calls(self) -> DataFrame:
        is_native = col("oms_flag") == NATIVE_CHILD_FLAG
        flags = {name: when(is_native, col(name)) for name in _CALL_FLAGS}
        return self._recent("child_orders").withColumns(flags)

    def new_fees(self) -> DataFrame:
        return self._recent("child_orders").withColumn(
            "fee", explode_outer(priority_fees())
        )

    def new_offers(self) -> DataFrame:
        return self._recent("child_orders").withColumn(
            "cashback", explode_outer(breach_offers())
        )

    def new_stock(self) -> DataFrame:
        return compute_new_system_availability(self._table("child_orders"), self.window)

    def task_flags(self) -> DataFrame:
        return self._recent("trip_tasks")

    def _home_of(self, table: str) -> str:
        return "trip_tasks" if table == "task_flags" else "customer_orders"

    def _checkout_list(self, array_col: str) -> DataFrame:
        return self._table("customer_orders").select("order_id", inline(array_col))


class FlatLayout(Layout):
    """Layout with separately partitioned detail tables. A child order gets one row per match."""

    def customers(self) -> DataFrame:
        return self._recent("order_customers")

    def old_calls(self) -> DataFrame:
        return self._recent("order_calls")

    def old_charges(self) -> DataFrame:
        return self.window.scan(self._table("order_charges"), by="created_at")

    def old_cashbacks(self) -> DataFrame:
        return self._recent("order_cashbacks")

    def new_calls(self) -> DataFrame:
        native_links = self._recent("child_links").filter(
            col("oms_flag") == NATIVE_CHILD_FLAG
        )
        calls = self._recent("child_calls").withColumnRenamed(
            "child_order_id", "external_id"
        )
        child_orders = self._recent("child_orders")
        orders_with_flags = self._joined(
            child_orders, native_links, "link_id", self.hot("child_links", "link_id")
        )
        return self._joined(
            orders_with_flags,
            calls,
            "external_id",
            self.hot("child_calls", "child_order_id"),
        )

    def new_fees(self) -> DataFrame:
        fees = self._recent("child_charges").filter(
            col("charges_type") == PRIORITY_FEE_TYPE
        )
        fees = fees.withColumnRenamed("charges_applicablevalue", "fee")
        return self._children_with(fees, "child_charges")

    def new_offers(self) -> DataFrame:
        is_breach_offer = col("gratificationdetail_type") == BREACH_OFFER_TYPE
        offers = self._recent("child_gratifications").filter(is_breach_offer)
        offers = offers.withColumnRenamed("gratificationdetail_amount", "cashback")
        return self._children_with(offers, "child_gratifications")

    def new_stock(self) -> DataFrame:
        items = self._recent("child_items").withColumnRenamed("child_order_id", "id")
        is_in_stock = col("fulfilability") == IN_STOCK
        counts = count_distinct_by_group(
            items, ["id"], "item_id", "total_ucodes", green_ucodes=is_in_stock
        )
        orders_with_counts = self._table("child_orders").join(counts, "id", "left")
        return orders_with_counts.withColumn("all_green_flag", flag(all_available()))

    def task_flags(self) -> DataFrame:
        return self._recent("task_flags")

    def _children_with(self, details: DataFrame, table: str) -> DataFrame:
        keyed_details = details.withColumnRenamed("child_order_id", "id")
        hot_keys = self.hot(table, "child_order_id")
        return self._joined(self._recent("child_orders"), keyed_details, "id", hot_keys)

    def _joined(
        self, child_orders: DataFrame, details: DataFrame, key: str, hot_keys: Counter
    ) -> DataFrame:
        skew = JoinSkew(self.hot("child_orders", key), hot_keys)
        return lookup_join(child_orders, details, key, heat=skew, row_id=["id"])


def detect_layout(tables: Tables, window: Lookback) -> Layout:
    """Infer the storage layout from the source's table names."""
    return (FlatLayout if "child_items" in tables else NestedLayout)(tables, window)
