"""Hourly and sessionized task activity, independent of log arrival order and batch boundaries.

Only logs whose partition date is within two days after the event are counted. Distinct events are
stored by day and task, and each batch is deduplicated against the state for its own keys only.
"""

from abc import abstractmethod
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from parcelclock.entities.tasks import POSTPONED
from parcelclock.functions.flags import flag, first_matching_label
from parcelclock.functions.times import day_of, hour_start, parse_utc_as_local
from parcelclock.operators.timelines import merge_spans
from parcelclock.paths import Folder
from parcelclock.sinks.keyed import KeyedTable
from parcelclock.sources import SCHEMAS
from parcelclock.streaming.job import StreamJob, StreamSource

MAX_DAYS_LATE = 2
BURST_GAP_SECONDS = 30 * 60


class _OnTimeLogJob(StreamJob):
    """Base class for jobs that deduplicate and aggregate on-time logs."""

    @cached_property
    def events(self) -> KeyedTable:
        """All distinct on-time events seen so far."""
        schema = (
            "event_day date, task_id bigint, status string, logged_at timestamp_ntz"
        )
        return KeyedTable(
            self.spark, self.folder / "events", schema, keys=["event_day", "task_id"]
        )

    @property
    @abstractmethod
    def table(self) -> KeyedTable:
        """The output table of aggregated events."""

    def result(self) -> DataFrame:
        return self.table.read()

    def _logs(self) -> DataFrame:
        """Return the log stream with a rejection ``reason`` column, which is null for valid logs."""
        days_late = datediff("dt", "event_day")
        rejection_rules = {
            "unreadable": isnull(days_late),
            "future_dated": days_late < 0,
            "late": days_late > MAX_DAYS_LATE,
        }
        return (
            self.tables.stream("task_logs")
            .withColumn("logged_at", parse_utc_as_local("created_on"))
            .withColumn("event_day", day_of("logged_at"))
            .withColumn("reason", first_matching_label(rejection_rules))
        )

    def _sightings(self, batch_id: int) -> DataFrame:
        """Return the events for a batch's days and tasks; ``is_new`` marks those first seen in it."""
        batch_events = self.events.batch(batch_id)
        if batch_id == 0:
            return batch_events.withColumn("is_new", lit(True))
        existing_events = self.events.around(
            batch_events.select(self.events.keys), before=batch_id
        )
        combined = batch_events.selectExpr("*", "true AS is_new").union(
            existing_events.selectExpr("*", "false")
        )
        return combined.groupBy(batch_events.columns).agg(
            bool_and("is_new").alias("is_new")
        )


class HourlyTaskStatus(_OnTimeLogJob):
    """Counts events and distinct tasks per local hour and status, and quarantines rejected logs."""

    name = "hourly_task_status"

    @cached_property
    def table(self) -> KeyedTable:
        def sum_counts(df: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in ("events", "tasks"))
            return df.groupBy("hour_start", "status").agg(*sums)

        schema = "hour_start timestamp_ntz, status string, events bigint, tasks bigint"
        return KeyedTable(self.spark, self.folder / "hours", schema, sum_counts)

    @cached_property
    def _unusable(self) -> KeyedTable:
        schema = f"{SCHEMAS['task_logs']}, reason string"
        return KeyedTable(
            self.spark, self.folder / "set_aside", schema, combine=lambda df: df
        )

    def arrivals(self) -> DataFrame:
        # Remarks can be long, and only the quarantine table stores them.
        return self._logs().withColumn(
            "remarks", when(isnotnull("reason"), col("remarks"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table_filters = {
            self.events: "reason IS NULL",
            self._unusable: "reason IS NOT NULL",
        }
        self._share_out(batch_df, batch_id, table_filters)
        # Count a task only if earlier batches had no events for it in the same hour and status.
        is_new_task = bool_and("is_new") & isnotnull("task_id")
        increments = (
            self._sightings(batch_id)
            .groupBy(hour_start("logged_at").alias("hour_start"), "status", "task_id")
            .agg(count_if("is_new").alias("events"), flag(is_new_task).alias("tasks"))
        )
        self.table.upsert(increments.filter("events > 0"), batch_id)

    def set_aside(self) -> DataFrame:
        """Return the quarantined logs unchanged, with their rejection ``reason``."""
        return self._unusable.read()


class TaskActivityBursts(_OnTimeLogJob):
    """Sessionizes each task's events into bursts with gaps of at most 30 minutes.

    A late event can merge two bursts. Spark's session windows would put all of a stuck task's events
    in one partition and delay each burst until the watermark passes it. Merging each batch's bursts
    into the table avoids both problems.
    """

    name = "task_activity_bursts"

    @cached_property
    def table(self) -> KeyedTable:
        schema = """
            task_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz,
            events bigint, postponements bigint
        """
        merge_bursts = partial(
            merge_spans,
            key="task_id",
            start="burst_start",
            end="burst_end",
            gap_seconds=BURST_GAP_SECONDS,
            sums=["events", "postponements"],
        )
        return KeyedTable(self.spark, self.folder / "bursts", schema, merge_bursts)

    def arrivals(self) -> DataFrame:
        valid_logs = self._logs().filter("reason IS NULL AND task_id IS NOT NULL")
        return valid_logs.select(self.events.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.upsert(batch_df, batch_id)
        new_events = self._sightings(batch_id).filter("is_new")
        bursts = new_events.select(
            "task_id",
            col("logged_at").alias("burst_start"),
            col("logged_at").alias("burst_end"),
            lit(1).alias("events"),
            flag(col("status") == POSTPONED).alias("postponements"),
        )
        self.table.upsert(bursts, batch_id)


def stream_hourly_task_status(
    spark: SparkSession, source: StreamSource, folder: Folder | None = None
) -> DataFrame:
    """Update the hourly task status counts, quarantining late, future-dated and unparseable logs."""
    return HourlyTaskStatus(spark, source, folder).run()


def stream_task_activity_bursts(
    spark: SparkSession, source: StreamSource, folder: Folder | None = None
) -> DataFrame:
    """Update each task's activity bursts to help identify stalled and looping tasks."""
    return TaskActivityBursts(spark, source, folder).run()
