"""Shipment status history (SCD Type 2), corrected for late-arriving logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from parcelclock.entities.tasks import get_shipment_tasks, parse_task_logs
from parcelclock.jobs.marks import FilingWatermark
from parcelclock.jobs.merges import merge_since_watermark
from parcelclock.operators.joins import lookup_join
from parcelclock.operators.timelines import pair_consecutive_events
from parcelclock.paths import Folder, resolve_job_folder, workspace
from parcelclock.sinks.keyed import KeyedTable, ReplacingTable
from parcelclock.sources import Source, open_tables

_PERIODS_SCHEMA = "shipment_id bigint, status string, valid_from timestamp_ntz, valid_to timestamp_ntz"


class StatusHistory:
    """Maintains a table of status periods and the status events they are derived from.

    A late-arriving log can split a period, and only the events show which status followed it. The
    events are therefore stored too, and periods are recomputed for every shipment in a batch.
    """

    def __init__(self, spark: SparkSession, folder: Folder | None = None):
        self.spark = spark
        self.folder = resolve_job_folder(spark, "status-history", folder)
        self._reports = KeyedTable(
            spark,
            self.folder / "reports",
            "shipment_id bigint, logged_at timestamp_ntz, status string",
            lambda df: _deduplicate_by_timestamp(df, "shipment_id"),
            keys=["shipment_id"],
        )
        self._periods = ReplacingTable(
            spark,
            self.folder / "periods",
            _PERIODS_SCHEMA,
            ["shipment_id", "valid_from"],
        )

    def merge(self, tasks: DataFrame, task_logs: DataFrame) -> None:
        """Merge a batch of raw logs. The merge is idempotent and safe to retry after an interruption."""
        logs_df = _deduplicate_by_timestamp(
            parse_task_logs(task_logs).dropna(), "task_id"
        )
        self._reports.upsert(lookup_join(logs_df, tasks.distinct(), "task_id", "inner"))
        for batch_id in range(
            self._periods.versions.next_batch(), self._reports.next_batch()
        ):
            self._revise(batch_id)

    def periods(self) -> DataFrame:
        """Return one row per period. ``valid_to`` is the next period's start, or null for the current one."""
        return self._periods.read()

    def status_at(self, timestamp: str) -> DataFrame:
        """Return the period in effect for each shipment at a local timestamp."""
        as_of_ts = lit(timestamp).cast("timestamp_ntz")
        not_expired = coalesce(col("valid_to") > as_of_ts, lit(True))
        return self.periods().filter((col("valid_from") <= as_of_ts) & not_expired)

    def _revise(self, batch_id: int) -> None:
        event = struct("logged_at", "status")
        with workspace(self.spark) as materialize:
            events_df = self._reports.touched(batch_id, "shipment_id")
            events_df = materialize(events_df) if batch_id else events_df
            first_events_df = events_df.groupBy("shipment_id").agg(
                F.min(event).alias("later")
            )
            event_pairs_df = pair_consecutive_events(
                events_df, "shipment_id", "logged_at"
            )
            transitions_df = event_pairs_df.filter(
                "earlier.status != later.status"
            ).drop("earlier")
            period_starts_df = materialize(
                first_events_df.union(transitions_df).select("shipment_id", "later.*")
            )

            open_periods_df = period_starts_df.groupBy("shipment_id").agg(
                F.max(event).alias("earlier")
            )
            closed_periods_df = pair_consecutive_events(
                period_starts_df, "shipment_id", "logged_at"
            )
            periods_df = closed_periods_df.unionByName(
                open_periods_df, allowMissingColumns=True
            ).selectExpr(
                "shipment_id",
                "earlier.status",
                "earlier.logged_at AS valid_from",
                "later.logged_at AS valid_to",
            )
            affected_ids_df = self._reports.batch(batch_id).select("shipment_id")
            self._periods.upsert(
                periods_df,
                batch_id,
                self._periods.read(batch_id, matching=affected_ids_df),
            )


def _deduplicate_by_timestamp(logs_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key and timestamp, breaking ties by the lexicographically greatest status."""
    return logs_df.groupBy(key, "logged_at").agg(F.max("status").alias("status"))


def shipment_status_history(
    spark: SparkSession,
    source: Source,
    built_through: date = date(2024, 6, 10),
    folder: Folder | None = None,
) -> DataFrame:
    """Build shipment status periods from logs ingested by ``built_through``, then merge later logs."""
    tables = open_tables(spark, source)
    history = StatusHistory(spark, folder)
    merge_since_watermark(
        tables["task_logs"],
        FilingWatermark(history.folder / "merged_through"),
        built_through,
        lambda logs_df: history.merge(get_shipment_tasks(tables), logs_df),
    )
    return history.periods()
