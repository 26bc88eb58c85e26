"""Streaming jobs that track parcels from pickup to delivery. Late data is never dropped."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from parcelclock.entities.tasks import is_closing, get_shipment_tasks
from parcelclock.functions.times import parse_utc_as_local
from parcelclock.jobs.merges import merge_logs, milestone_table
from parcelclock.paths import Folder
from parcelclock.sinks.keyed import KeyedTable
from parcelclock.streaming.job import StreamJob, StreamSource


class ShipmentMilestones(StreamJob):
    """Tracks each shipment's first attempt and delivery, correcting them if earlier events arrive late."""

    name = "shipment_milestones"

    @cached_property
    def milestones(self) -> KeyedTable:
        """One row per shipment with at least one attempt."""
        return milestone_table(self.spark, self.folder / "milestones")

    def arrivals(self) -> DataFrame:
        logs = self.tables.stream("task_logs")
        return logs.filter(is_closing()).select("task_id", "status", "created_on")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tasks = self._fixed_rows(
            get_shipment_tasks(self.tables), batch_df.select("task_id"), batch_id
        )
        merge_logs(self.milestones, tasks, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.milestones.read()


class FirstMileState(StreamJob):
    """Tracks each parcel's first and latest pickup scan, and the latest scan's collection point."""

    name = "first_mile_state"

    @cached_property
    def parcels(self) -> KeyedTable:
        """One row per parcel label."""
        schema = """
            lbn string, fm_aggregator_id bigint,
            first_scan_at timestamp_ntz, last_scan_at timestamp_ntz
        """
        return KeyedTable(
            self.spark, self.folder / "parcels", schema, _get_first_and_latest_scan
        )

    def arrivals(self) -> DataFrame:
        scanned_at = parse_utc_as_local("created_on")
        return (
            self.tables.stream("first_mile_logs")
            .select("lbn", "fm_aggregator_id", scanned_at.alias("last_scan_at"))
            .dropna(subset=["lbn", "last_scan_at"])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.parcels.upsert(
            batch_df.withColumn("first_scan_at", col("last_scan_at")), batch_id
        )

    def result(self) -> DataFrame:
        return self.parcels.read()


def _get_first_and_latest_scan(scans: DataFrame) -> DataFrame:
    latest_scan = F.max(struct("last_scan_at", "fm_aggregator_id")).alias("latest")
    aggregated = scans.groupBy("lbn").agg(
        F.min("first_scan_at").alias("first_scan_at"), latest_scan
    )
    return aggregated.select("lbn", "first_scan_at", "latest.*")


def stream_shipment_milestones(
    spark: SparkSession, source: StreamSource, folder: Folder | None = None
) -> DataFrame:
    """Update each shipment's first attempt and delivery times from new task logs."""
    return ShipmentMilestones(spark, source, folder).run()


def stream_first_mile_state(
    spark: SparkSession, source: StreamSource, folder: Folder | None = None
) -> DataFrame:
    """Update the snapshot of each parcel's pickup scans from new first-mile logs."""
    return FirstMileState(spark, source, folder).run()
