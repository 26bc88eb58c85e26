"""Streaming job that reconciles guarantee credits against the amounts offered."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from parcelclock.entities.money import (
    cast_money_total,
    breach_offers,
    aggregate_credits_by_order,
    get_guarantee_credits,
)
from parcelclock.functions.flags import zero_if_null
from parcelclock.paths import Folder
from parcelclock.sinks.keyed import KeyedTable
from parcelclock.streaming.job import StreamJob, StreamSource


class WalletCredits(StreamJob):
    """Tracks each new-system order's total guarantee credits and whether they exceed its offer."""

    name = "wallet_credits"

    @cached_property
    def orders(self) -> KeyedTable:
        """One row per credited order."""
        schema = """
            order_id string, credits bigint, credited_amount decimal(20,2),
            offered_amount decimal(10,2), overpaid boolean
        """
        return KeyedTable(
            self.spark, self.folder / "orders", schema, _aggregate_credits
        )

    def arrivals(self) -> DataFrame:
        credits = get_guarantee_credits(self.tables.stream("wallet_transactions"))
        return credits.select("order_id", "amount")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped_orders = self.tables["child_orders"].groupBy(
            col("external_id").alias("order_id")
        )
        offers = grouped_orders.agg(
            zero_if_null(F.max(array_max(breach_offers()))).alias("offered_amount")
        )
        offers = self._fixed_rows(offers, batch_df.select("order_id"), batch_id)
        self.orders.upsert(
            aggregate_credits_by_order(batch_df).join(offers, "order_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.orders.read()


def _aggregate_credits(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("order_id").agg(
        F.sum("credits").alias("credits"),
        cast_money_total(F.sum("credited_amount")).alias("credited_amount"),
        F.max("offered_amount").alias("offered_amount"),
    )
    return totals.withColumn("overpaid", col("credited_amount") > col("offered_amount"))


def stream_wallet_credits(
    spark: SparkSession, source: StreamSource, folder: Folder | None = None
) -> DataFrame:
    """Update each order's guarantee credits and flag orders credited more than was offered."""
    return WalletCredits(spark, source, folder).run()
