"""Order and shipment lookups for the report.

Every lookup is a left join on a single key, so multiple matches fan out into one report row per
combination. Use ``report_fanout_audit`` to locate the fan-out, and the ``one_row_per_order``
variant for aggregation.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcelclock.entities.money import get_guarantee_credits
from parcelclock.entities.orders import reported_orders, text_order_id
from parcelclock.entities.shipments import has_wrong_address
from parcelclock.entities.stock import old_order_availability
from parcelclock.entities.tasks import recent_milestones
from parcelclock.entities.warehouse import get_reported_warehouse_orders
from parcelclock.functions.times import parse_timestamp
from parcelclock.operators.joins import JoinSkew, lookup_join
from parcelclock.plans.report.entries import (
    build_cashback_entries,
    build_confirmation_entries,
    build_fee_entries,
)
from parcelclock.plans.report.layouts import detect_layout
from parcelclock.sources import Lookback, Tables
from parcelclock.sources.tables import CachedTables

# The four staging tables. The nightly job materializes them; queries compute them on the fly.
STAGES: dict[str, Callable[[Tables, Lookback], DataFrame]] = {
    "priority_orders": reported_orders,
    "recent_shipments": lambda tables, window: window.scan(tables["shipments"]),
    "item_availability": old_order_availability,
    "shipment_milestones": recent_milestones,
}


class Lookup(NamedTuple):
    """A lookup DataFrame and its join key. ``hot`` holds the hot keys if the key is not unique."""

    rows: DataFrame
    key: str
    hot: Mapping = {}


class ReportSources:
    """The report's orders, shipments and lookups for a lookback window, joined on demand."""

    def __init__(
        self,
        tables: Tables,
        window: Lookback,
        staged: Mapping[str, DataFrame] | None = None,
    ):
        self.tables = CachedTables(tables)
        self.window = window
        self.staged = staged or {}
        self.layout = detect_layout(self.tables, window)
        self.profile = self.layout.profile

    def orders(self, *lookups: Lookup) -> DataFrame:
        """Join the base priority orders to the given lookups in sequence."""
        return self._joined(
            self._stage("priority_orders"), "order_facts", "order_id", lookups
        )

    def shipments(self, *lookups: Lookup) -> Lookup:
        """Return shipments joined to the given lookups, keyed by ``reference_id``.

        Applying these lookups before the join to orders keeps the shuffled rows narrow, and avoids
        skew on the null shipment id of orders without a shipment.
        """
        shipments = self._stage("recent_shipments").withColumn(
            "wrong_address", has_wrong_address()
        )
        pruned_df = shipments.drop(
            "dt", "rerouted_flag", "committed_expected_delivery_date"
        )
        joined_df = self._joined(pruned_df, "shipments", "shipment_id", lookups)
        return Lookup(
            joined_df, "reference_id", self.profile.hot("shipments", "reference_id")
        )

    def milestones(self) -> Lookup:
        """Return each shipment's first attempt and delivery times from the rider's log."""
        if "shipment_milestones" in self.staged:
            return Lookup(self.staged["shipment_milestones"], "shipment_id")
        skew = JoinSkew(self.profile.hot("trip_tasks", "task_id"))
        return Lookup(recent_milestones(self.tables, self.window, skew), "shipment_id")

    def latest_tasks(self) -> Lookup:
        """Return the tasks flagged as latest for each shipment, with their trip ids."""
        latest_tasks = self.layout.task_flags().filter("latest_task_flag = 1")
        hot_keys = self.layout.hot("task_flags", "shipment_id")
        return Lookup(
            latest_tasks.select("shipment_id", "trip_id", "task_id"),
            "shipment_id",
            hot_keys,
        )

    def pickups(self) -> Lookup:
        """Return the latest parseable pickup scan time for each parcel label."""
        latest_scan_time = F.max(parse_timestamp("created_on")).alias("scanned_at")
        return Lookup(
            self._recent("first_mile_logs").groupBy("lbn").agg(latest_scan_time), "lbn"
        )

    def warehouse(self) -> Lookup:
        """Return each order's warehouse records, whose ready time may differ from the order's."""
        warehouse_orders = get_reported_warehouse_orders(self.tables, self.window).drop(
            "dt", "order_category"
        )
        renamed_df = warehouse_orders.withColumnRenamed(
            "max_rfd_time", "warehouse_rfd_time"
        )
        hot_keys = self.profile.hot("warehouse_orders", "external_order_id")
        return Lookup(renamed_df, "external_order_id", hot_keys)

    def customers(self) -> Lookup:
        """Return the customer segment at checkout."""
        checkouts = self.layout.customers().select(
            col("order_id").alias("parent_order_id"),
            "tenant",
            "user_type_monthly",
            "loyalty_order",
            "chronic_flag",
        )
        return Lookup(
            checkouts, "parent_order_id", self.layout.hot("order_customers", "order_id")
        )

    def partners(self) -> Lookup:
        """Return the supplying warehouses and retailers."""
        hot_keys = self.profile.hot("partners", "partner_id")
        return Lookup(self.tables["partners"], "partner_id", hot_keys)

    def confirmations(self) -> Lookup:
        """Return each order's confirmation calls."""
        hot_keys = self.layout.hot_orders("order_calls")
        return Lookup(build_confirmation_entries(self.layout), "order_id", hot_keys)

    def fees(self) -> Lookup:
        """Return each order's priority fees."""
        return Lookup(
            build_fee_entries(self.layout),
            "order_id",
            self.layout.hot_orders("order_charges"),
        )

    def cashbacks(self) -> Lookup:
        """Return each order's cashback entries."""
        credits = get_guarantee_credits(self._recent("wallet_transactions"))
        hot_keys = self.layout.hot_orders("order_cashbacks")
        hot_keys += self.profile.hot("wallet_transactions", "order_id")
        return Lookup(
            build_cashback_entries(self.layout, credits), "order_id", hot_keys
        )

    def old_stock(self) -> Lookup:
        """Return the product counts for each old-system order."""
        counts = self._stage("item_availability").withColumn(
            "order_id", text_order_id()
        )
        return Lookup(counts, "order_id")

    def new_stock(self) -> Lookup:
        """Return the all-in-stock flag for child orders from any date partition."""
        child_orders = self.layout.new_stock().selectExpr(
            "external_id AS order_id", "all_green_flag"
        )
        return Lookup(
            child_orders, "order_id", self.profile.hot("child_orders", "external_id")
        )

    def _stage(self, name: str) -> DataFrame:
        return (
            self.staged[name]
            if name in self.staged
            else STAGES[name](self.tables, self.window)
        )

    def _recent(self, name: str) -> DataFrame:
        return self.window.scan(self.tables[name])

    def _joined(
        self, df: DataFrame, table: str, id_col: str, lookups: tuple[Lookup, ...]
    ) -> DataFrame:
        """Join rows of a profiled table to each lookup in sequence. ``id_col`` must be non-null."""
        has_fanout = False
        for lookup in lookups:
            # Fan-out on a lookup's hot key creates new hot keys that the table profiles do not capture.
            hot_keys = self.profile.hot(table, lookup.key) or (
                None if has_fanout else {}
            )
            skew = JoinSkew(hot_keys, lookup.hot)
            row_id_cols = {id_col, *(other.key for other in lookups)}
            df = lookup_join(
                df, lookup.rows, lookup.key, heat=skew, row_id=sorted(row_id_cols)
            )
            has_fanout |= any(value is not None for value in lookup.hot)
        return df
