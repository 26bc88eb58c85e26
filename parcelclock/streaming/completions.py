"""Streaming job for each task's outcome within its time limit."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from parcelclock.entities.tasks import get_closing_logs
from parcelclock.functions.times import parse_utc_as_local
from parcelclock.operators.timelines import as_of_join
from parcelclock.operators.unions import union_all
from parcelclock.paths import Folder
from parcelclock.sinks.keyed import KeyedTable
from parcelclock.streaming.job import StreamJob, StreamSource

TIME_LIMIT = timedelta(hours=4)
TIMED_OUT = "TIMED_OUT"


class TaskCompletions(StreamJob):
    """Joins each task to its first closing log within four hours of its creation.

    Either side may arrive days before the other, so no watermark could bound a stream-stream
    join. Both sides are stored in state tables instead. A task with no matching log is written as
    timed out, and corrected when its log arrives.
    """

    name = "task_completions"

    @cached_property
    def tasks(self) -> KeyedTable:
        """All task creation events seen so far."""
        schema = "task_id bigint, created_at timestamp_ntz"
        return KeyedTable(self.spark, self.folder / "tasks", schema, keys=["task_id"])

    @cached_property
    def logs(self) -> KeyedTable:
        """All closing logs seen so far."""
        schema = "task_id bigint, status string, logged_at timestamp_ntz"
        return KeyedTable(
            self.spark, self.folder / "closing_logs", schema, keys=["task_id"]
        )

    @cached_property
    def completions(self) -> KeyedTable:
        """One row per task and creation time."""
        schema = "task_id bigint, created_at timestamp_ntz, closed_at timestamp_ntz, outcome string"
        return KeyedTable(
            self.spark, self.folder / "completions", schema, _get_earliest_closing
        )

    def arrivals(self) -> DataFrame:
        tasks = self.tables.stream("trip_tasks").select(
            "task_id", parse_utc_as_local("created_on").alias("created_at")
        )
        return union_all([tasks, get_closing_logs(self.tables.stream("task_logs"))])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table_filters = {
            self.tasks: "created_at IS NOT NULL",
            self.logs: "task_id IS NOT NULL AND logged_at IS NOT NULL",
        }
        self._share_out(batch_df, batch_id, table_filters)
        # Tasks and logs from earlier batches are already joined, so read each side's state only for
        # the keys in the other side's new rows.
        new_tasks = self.tasks.batch(batch_id)
        new_logs = self.logs.batch(batch_id)
        existing_tasks = self.tasks.read(
            before=batch_id, matching=new_logs.select("task_id")
        )
        existing_logs = self.logs.read(
            before=batch_id, matching=new_tasks.select("task_id")
        )
        joined = as_of_join(
            new_tasks.unionByName(existing_tasks),
            new_logs.unionByName(existing_logs),
            on="task_id",
            at="created_at",
            time="logged_at",
            forward=True,
        )
        within_limit = col("event.logged_at") <= col("created_at") + TIME_LIMIT
        closing_log = when(within_limit, col("event"))
        completions = joined.withColumns(
            {"closed_at": closing_log.logged_at, "outcome": closing_log.status}
        )
        self.completions.upsert(completions, batch_id)

    def result(self) -> DataFrame:
        return self.completions.read()


def _get_earliest_closing(rows: DataFrame) -> DataFrame:
    earliest_closing = F.min(
        when(isnotnull("closed_at"), struct("closed_at", "outcome"))
    )
    return rows.groupBy("task_id", "created_at").agg(
        earliest_closing.closed_at.alias("closed_at"),
        coalesce(earliest_closing.outcome, lit(TIMED_OUT)).alias("outcome"),
    )


def stream_task_completions(
    spark: SparkSession, source: StreamSource, folder: Folder | None = None
) -> DataFrame:
    """Update task outcomes from new tasks and logs; tasks not closed within four hours time out."""
    return TaskCompletions(spark, source, folder).run()
