"""Alerts for priority orders whose deadline passed before they were delivered or cancelled."""

from datetime import date, datetime, time, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, least, lit

from parcelclock.entities.orders import is_priority, with_deadline
from parcelclock.functions.flags import first_matching_label
from parcelclock.operators.joins import lookup_join
from parcelclock.operators.milestones import earliest_per_key
from parcelclock.operators.unions import union_all
from parcelclock.paths import Folder, workspace
from parcelclock.sinks.keyed import KeyedTable, ReplacingTable
from parcelclock.sources import DEFAULT_AS_OF
from parcelclock.sources.lookback import local_now
from parcelclock.streaming.job import StreamJob, StreamSource


class OverdueOrders(StreamJob):
    """Inserts, updates and retracts alerts as order and shipment rows arrive, in any order.

    An alert is stored as soon as an order is known to be unsettled, and is filtered out at read time
    until its deadline passes. No later event or timer is needed to trigger it.
    """

    name = "overdue_orders"

    @cached_property
    def promises(self) -> KeyedTable:
        """The latest deadline and earliest cancellation time per order and reference."""
        schema = """
            order_id string, reference_id string,
            deadline timestamp_ntz, min_cancelled_time timestamp_ntz
        """
        path = self.folder / "promises"
        return KeyedTable(
            self.spark, path, schema, _get_latest_promise, keys=["order_id"]
        )

    @cached_property
    def references(self) -> KeyedTable:
        """Index from reference ID to order IDs, used to look up the orders a delivery settles."""
        schema = "reference_id string, order_id string"
        return KeyedTable(
            self.spark, self.folder / "references", schema, keys=["reference_id"]
        )

    @cached_property
    def deliveries(self) -> KeyedTable:
        """The earliest delivery time per reference."""
        schema = "reference_id string, delivered_time timestamp_ntz"
        get_earliest = partial(
            earliest_per_key, key="reference_id", times=["delivered_time"]
        )
        path = self.folder / "deliveries"
        return KeyedTable(self.spark, path, schema, get_earliest, keys=["reference_id"])

    @cached_property
    def alerts(self) -> ReplacingTable:
        """One row per order that is unsettled, or was settled after its deadline."""
        schema = """
            order_id string, deadline timestamp_ntz, settled_at timestamp_ntz, alert_state string
        """
        return ReplacingTable(self.spark, self.folder / "alerts", schema, ["order_id"])

    def arrivals(self) -> DataFrame:
        orders = with_deadline(self.tables.stream("order_facts").filter(is_priority()))
        shipments = self.tables.stream("shipments").select(self.deliveries.schema.names)
        return union_all([orders.select(self.promises.schema.names), shipments])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table_filters = {
            self.promises: "order_id IS NOT NULL",
            self.references: "order_id IS NOT NULL AND reference_id IS NOT NULL",
            self.deliveries: "reference_id IS NOT NULL AND delivered_time IS NOT NULL",
        }
        self._share_out(batch_df, batch_id, table_filters)
        if batch_id == 0:
            self.alerts.upsert(
                _build_alerts(self.promises.read(), self.deliveries.read()), batch_id
            )
            return

        delivered_refs = self.deliveries.batch(batch_id).select("reference_id")
        settled_orders = self.references.read(
            before=batch_id, matching=delivered_refs
        ).select("order_id")
        with workspace(self.spark) as materialize:
            affected_orders = materialize(
                self.promises.batch(batch_id).select("order_id").union(settled_orders)
            )
            promises = materialize(self.promises.read(matching=affected_orders))
            deliveries = self.deliveries.read(matching=promises.select("reference_id"))
            existing_alerts = self.alerts.read(
                before=batch_id, matching=affected_orders
            )
            self.alerts.upsert(
                _build_alerts(promises, deliveries), batch_id, withdraw=existing_alerts
            )

    def result(self, clock: datetime | None = None) -> DataFrame:
        """Return the alerts due as of the local time ``clock``, which defaults to now."""
        cutoff = lit(str(clock or local_now())).cast("timestamp_ntz")
        return self.alerts.read().filter(col("deadline") < cutoff)


def _get_latest_promise(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id", "reference_id").agg(
        F.max("deadline").alias("deadline"),
        F.min("min_cancelled_time").alias("min_cancelled_time"),
    )


def _build_alerts(promises: DataFrame, deliveries: DataFrame) -> DataFrame:
    state_conditions = {
        "open": isnull("settled_at"),
        "settled_late": expr("settled_at > deadline"),
    }
    return (
        lookup_join(promises, deliveries, "reference_id", unique=True)
        .groupBy("order_id")
        .agg(
            F.max("deadline").alias("deadline"),
            F.min(least("min_cancelled_time", "delivered_time")).alias("settled_at"),
        )
        .withColumn("alert_state", first_matching_label(state_conditions))
        .dropna(subset=["deadline", "alert_state"])
    )


def stream_overdue_orders(
    spark: SparkSession,
    source: StreamSource,
    as_of: date = DEFAULT_AS_OF,
    folder: Folder | None = None,
) -> DataFrame:
    """Update the overdue alerts and return those due by the end of the ``as_of`` date."""
    job = OverdueOrders(spark, source, folder)
    job.run()
    return job.result(clock=datetime.combine(as_of + timedelta(days=1), time.min))
