"""Ingest raw task logs and quarantine invalid records."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from parcelclock.entities.tasks import CLOSING_STATUSES, OPEN_STATUSES
from parcelclock.functions.flags import first_matching_label, null_safe_not_in
from parcelclock.functions.times import parse_timestamp
from parcelclock.operators.unions import union_all
from parcelclock.paths import Folder, resolve_job_folder
from parcelclock.session import run_concurrently
from parcelclock.sinks.tables import FolderTable
from parcelclock.sources import SCHEMAS, require_columns

ACCEPTED = "accepted"

_RAW_SCHEMA = SCHEMAS["task_logs"]
_ACCEPTED_SCHEMA = _RAW_SCHEMA.replace("created_on string", "created_on timestamp_ntz")
_QUARANTINE_SCHEMA = f"outcome string, {_RAW_SCHEMA}"


def log_validation_outcome() -> Column:
    """Return the first validation check a raw log fails, or ``accepted`` if it passes them all."""
    failure_conditions = {
        "null_task": isnull("task_id"),
        "bad_time": isnull(parse_timestamp("created_on")),
        "unknown_status": null_safe_not_in("status", OPEN_STATUSES + CLOSING_STATUSES),
    }
    return first_matching_label(failure_conditions, ACCEPTED)


class TaskLogStore:
    """Stores logs in two tables: ``accepted`` with parsed UTC timestamps, ``quarantine`` with raw values."""

    def __init__(self, spark: SparkSession, folder: Folder | None = None):
        self.spark = spark
        folder = resolve_job_folder(spark, "task-logs", folder)
        self._accepted = FolderTable(spark, folder / "accepted")
        self._quarantine = FolderTable(spark, folder / "quarantine")

    def load(self, landing: FolderTable, days: Iterable[date] | None = None) -> None:
        """Load the given landing partitions (all by default), overwriting them in both tables.

        Invalid values never fail a load. A partition with a missing or mistyped column fails it
        before anything is written.
        """
        raw_df = landing.read(_RAW_SCHEMA)
        load_dates = landing.days() if days is None else set(days)
        if days is not None:
            raw_df = raw_df.filter(col("dt").isin(sorted(load_dates)))
        run_concurrently(
            self.spark,
            [partial(_check_schema, landing, day) for day in sorted(load_dates)],
        )

        validated_df = raw_df.withColumn("outcome", log_validation_outcome())
        is_valid = col("outcome") == ACCEPTED
        created_ts = col("created_on").try_cast("timestamp_ntz")
        accepted_df = (
            validated_df.filter(is_valid)
            .drop("outcome")
            .withColumn("created_on", created_ts)
        )
        # Accepted rows keep the landing table's date partitioning, so they need no shuffle.
        writes = [
            partial(
                _overwrite_partitions,
                self._accepted,
                accepted_df,
                load_dates,
                rebalance=False,
            ),
            partial(
                _overwrite_partitions,
                self._quarantine,
                validated_df.filter(~is_valid),
                load_dates,
                rebalance=True,
            ),
        ]
        with self._quarantine.sized_files():
            run_concurrently(self.spark, writes)

    def accepted(self) -> DataFrame:
        """Return the logs that passed validation."""
        return self._accepted.read(_ACCEPTED_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the rejected logs unchanged, with the rejection reason in ``outcome``."""
        return self._quarantine.read(_QUARANTINE_SCHEMA)

    def summary(self) -> DataFrame:
        """Return row counts by date and outcome, with the timestamp range of the accepted rows."""
        accepted_df = self.accepted().select(
            "dt", lit(ACCEPTED).alias("outcome"), "created_on"
        )
        return (
            union_all([accepted_df, self.quarantined().select("dt", "outcome")])
            .groupBy("dt", "outcome")
            .agg(
                count("*").alias("row_count"),
                F.min("created_on").alias("first_created_on"),
                F.max("created_on").alias("last_created_on"),
            )
        )


def _check_schema(landing: FolderTable, day: date) -> None:
    folder = str(landing.day_path(day))
    partition_df = landing.spark.read.load(
        folder, landing.file_format, basePath=str(landing.path)
    )
    require_columns(partition_df.schema, _RAW_SCHEMA, folder)


def _overwrite_partitions(
    table: FolderTable, rows: DataFrame, days: set[date], rebalance: bool
) -> None:
    """Overwrite the partitions for ``days`` with ``rows``, clearing any that no longer have data."""
    reloaded_dates = table.days() & days
    table.replace_days(rows, rebalance)
    if reloaded_dates:
        written_dates_df = (
            rows.filter(col("dt").isin(sorted(reloaded_dates))).select("dt").distinct()
        )
        for day in reloaded_dates - {row.dt for row in written_dates_df.collect()}:
            table.empty_day(day, like=rows)
