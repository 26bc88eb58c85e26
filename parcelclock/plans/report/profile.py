"""Detect hot join keys in the report's sources with one sampled scan per large table."""

from collections import Counter
from functools import cache, partial

from parcelclock.entities.money import get_guarantee_credits
from parcelclock.entities.orders import reported_orders
from parcelclock.operators.skew import is_large, profile_keys
from parcelclock.session import run_concurrently
from parcelclock.sources import Lookback, Tables

# The report's join keys for each table, covering both layouts.
_JOIN_KEYS = {
    "order_facts": "order_id parent_order_id external_order_id reference_id partner_id",
    "shipments": "shipment_id reference_id lbn",
    "trip_tasks": "task_id shipment_id",
    "task_flags": "shipment_id",
    "warehouse_orders": "external_order_id",
    "partners": "partner_id",
    "wallet_transactions": "order_id",
    "customer_orders": "order_id",
    "order_customers": "order_id",
    "order_calls": "order_id",
    "order_charges": "order_id",
    "order_cashbacks": "order_id",
    "child_orders": "id external_id link_id",
    "child_links": "link_id",
    "child_calls": "child_order_id",
    "child_charges": "child_order_id",
    "child_gratifications": "child_order_id",
}
# Tables that the report reads across all date partitions.
_FULL_SCAN_TABLES = {
    "trip_tasks",
    "partners",
    "customer_orders",
    "order_charges",
    "child_orders",
}


class SourceProfile:
    """Profiles all of a table's join keys on first access and caches the result. Runs no joins."""

    def __init__(self, tables: Tables, window: Lookback):
        self._tables, self._window = tables, window
        self._profile = cache(self._scan)

    def hot(self, table: str, key: str) -> Counter:
        """Return a column's hot keys with their estimated row counts. Empty for small tables."""
        return self._profile(table).get(key, Counter())

    def hot_order_ids(self, *table_keys: tuple[str, str]) -> Counter:
        """Merge the hot order ids of several (table, key) pairs, converting the ids to strings."""
        row_counts = Counter()
        for table, key in table_keys:
            hot_keys = self.hot(table, key)
            row_counts.update(
                {str(value): hot_keys[value] for value in hot_keys if value is not None}
            )
        return row_counts

    def scan_all(self) -> None:
        """Eagerly profile all tables concurrently."""
        scans = [
            partial(self._profile, table)
            for table in _JOIN_KEYS
            if table in self._tables
        ]
        run_concurrently(self._tables["order_facts"].sparkSession, scans)

    def _scan(self, table: str) -> dict[str, Counter]:
        df = self._tables[table]
        if not is_large(df):
            return {}
        if table == "order_facts":
            df = reported_orders(self._tables, self._window)
        elif table == "wallet_transactions":
            df = get_guarantee_credits(self._window.scan(df))
        elif table not in _FULL_SCAN_TABLES:
            df = self._window.scan(df)
        return profile_keys(
            df, [key for key in _JOIN_KEYS[table].split() if key in df.columns]
        )
