"""Streaming job for current stock availability per order."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, when

from parcelclock.entities.stock import is_in_stock
from parcelclock.operators.joins import lookup_join
from parcelclock.paths import Folder
from parcelclock.sinks.keyed import KeyedTable, ReplacingTable
from parcelclock.streaming.job import StreamJob, StreamSource


class ItemAvailability(StreamJob):
    """Counts each legacy order's products and how many were in stock at their latest check.

    A newer check can mark a product out of stock again, so the counts are not additive. The job
    stores the latest check per order line and recomputes the counts for orders affected by a batch.
    """

    name = "item_availability"

    @cached_property
    def lines(self) -> KeyedTable:
        """One row per order line that has been checked."""
        schema = """
            id bigint, order_id bigint, ucode string, logged_at timestamp_ntz,
            found_at timestamp_ntz
        """
        path = self.folder / "lines"
        return KeyedTable(
            self.spark, path, schema, _get_latest_checks, keys=["order_id"]
        )

    @cached_property
    def orders(self) -> ReplacingTable:
        """One row per order with a checked line."""
        schema = "order_id bigint, total_ucodes bigint, green_now bigint, checked_at timestamp_ntz"
        return ReplacingTable(self.spark, self.folder / "orders", schema, ["order_id"])

    def arrivals(self) -> DataFrame:
        checks = self.tables.stream("quantity_logs").filter(isnotnull("logged_at"))
        return checks.select(
            col("medicine_notes_id").alias("id"),
            "logged_at",
            when(is_in_stock(), col("logged_at")).alias("found_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        order_lines = self.tables["medicine_notes"].filter(isnotnull("order_id"))
        order_lines = self._fixed_rows(
            order_lines["id", "order_id", "ucode"], batch_df.select("id"), batch_id
        )
        self.lines.upsert(lookup_join(batch_df, order_lines, "id", "inner"), batch_id)
        in_stock = col("found_at") == col("logged_at")
        counts = (
            self.lines.touched(batch_id, "order_id")
            .groupBy("order_id", "ucode")
            .agg(
                bool_or(in_stock).alias("green"), F.max("logged_at").alias("logged_at")
            )
            .groupBy("order_id")
            .agg(
                count("ucode").alias("total_ucodes"),
                count_if(col("green") & isnotnull("ucode")).alias("green_now"),
                F.max("logged_at").alias("checked_at"),
            )
        )
        self.orders.upsert(counts, batch_id)

    def result(self) -> DataFrame:
        return self.orders.read()


def _get_latest_checks(checks: DataFrame) -> DataFrame:
    """Return the latest check time and latest in-stock time for each order line."""
    max_timestamps = (F.max(name).alias(name) for name in ("logged_at", "found_at"))
    return checks.groupBy("id", "order_id", "ucode").agg(*max_timestamps)


def stream_item_availability(
    spark: SparkSession, source: StreamSource, folder: Folder | None = None
) -> DataFrame:
    """Update each order's in-stock product count from new stock checks."""
    return ItemAvailability(spark, source, folder).run()
