"""Tables maintained by incrementally merging newly ingested rows instead of by full rebuilds."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from parcelclock.entities.tasks import (
    MILESTONES,
    shipment_milestones,
    get_shipment_tasks,
    parse_task_logs,
)
from parcelclock.functions.flags import first_matching_label
from parcelclock.jobs.marks import FilingWatermark
from parcelclock.operators.milestones import earliest_per_key
from parcelclock.paths import Folder, resolve_job_folder
from parcelclock.sinks.keyed import KeyedTable
from parcelclock.sources import Source, open_tables

# A shipment's current row is the one that sorts highest on these columns, in order.
_SNAPSHOT_PRECEDENCE = (
    "dt",
    "delivered_time",
    "shipment_cancellation_time",
    "latest_ofd_time",
    "shipment_status",
)
_SNAPSHOT_SCHEMA = """
    shipment_id bigint, shipment_status string, latest_ofd_time timestamp_ntz,
    delivered_time timestamp_ntz, shipment_cancellation_time timestamp_ntz, first_dt date, dt date
"""


def milestone_table(spark: SparkSession, path: Folder) -> KeyedTable:
    """Return the shipment milestones table, which keeps the earliest times regardless of arrival order."""
    schema = ", ".join(
        ["shipment_id bigint", *(f"{name} timestamp_ntz" for name in MILESTONES)]
    )
    combine_fn = partial(earliest_per_key, key="shipment_id", times=list(MILESTONES))
    return KeyedTable(spark, path, schema, combine_fn)


def merge_logs(
    table: KeyedTable,
    tasks: DataFrame,
    task_logs: DataFrame,
    batch_id: int | None = None,
) -> None:
    """Merge a batch of raw logs. Every shipment with a parseable log gets a row, regardless of status."""
    table.upsert(
        shipment_milestones(tasks, parse_task_logs(task_logs), how="inner"), batch_id
    )


def merge_since_watermark(
    df: DataFrame,
    watermark: FilingWatermark,
    built_through: date,
    merge_fn: Callable[[DataFrame], None],
) -> None:
    """Run the initial load if needed, then merge the rows ingested since the watermark.

    The last merged partition is reprocessed because it may have received more rows, so ``merge_fn``
    must be idempotent. Partitions covered by the initial load are never reprocessed.
    """
    if watermark.day() is None:
        merge_fn(df.filter(df.dt <= built_through))
        watermark.advance(built_through)
    incremental_df = df.filter((df.dt > built_through) & (df.dt >= watermark.day()))
    if latest_date := incremental_df.agg(F.max("dt")).first()[0]:
        merge_fn(incremental_df)
        watermark.advance(latest_date)


def get_milestone_changes(table: KeyedTable, since_batch: int) -> DataFrame:
    """Return all rows, labelled as inserted, updated or unchanged from ``since_batch`` onward."""
    milestone_times = struct(*MILESTONES)
    previous_df = table.read(before=since_batch).select(
        "shipment_id", milestone_times.alias("earlier")
    )
    change_conditions = {
        "inserted": isnull("earlier"),
        "unchanged": col("earlier") == milestone_times,
    }
    return (
        table.read()
        .join(previous_df, "shipment_id", "left")
        .select(
            "shipment_id",
            *MILESTONES,
            first_matching_label(change_conditions, "updated").alias("change_type"),
        )
    )


def milestone_incremental_merge(
    spark: SparkSession,
    source: Source,
    built_through: date = date(2024, 6, 10),
    folder: Folder | None = None,
) -> DataFrame:
    """Build milestones from logs ingested by ``built_through``, merge later logs and return the changes.

    If ``folder`` contains a previous run, only the logs ingested since that run are read.
    """
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "milestones", folder)
    table = milestone_table(spark, folder / "shipment_milestones")
    merge_fn = partial(merge_logs, table, get_shipment_tasks(tables))
    merge_since_watermark(
        tables["task_logs"],
        FilingWatermark(folder / "merged_through"),
        built_through,
        merge_fn,
    )
    return get_milestone_changes(table, since_batch=1)


def snapshot_table(spark: SparkSession, path: Folder) -> KeyedTable:
    """Return the table of each shipment's latest row and first ingestion date, whatever the arrival order."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_record = F.max(struct(*_SNAPSHOT_PRECEDENCE)).alias("current")
        merged_df = df.groupBy("shipment_id").agg(
            latest_record, F.min("first_dt").alias("first_dt")
        )
        return merged_df.select("shipment_id", "current.*", "first_dt")

    return KeyedTable(spark, path, _SNAPSHOT_SCHEMA, get_latest_records)


def upsert_shipments(table: KeyedTable, shipments_df: DataFrame) -> None:
    """Idempotently upsert a batch of shipment rows into the snapshot."""
    table.upsert(shipments_df.withColumn("first_dt", col("dt")))


def shipment_snapshot_upsert(
    spark: SparkSession,
    source: Source,
    batch_ends: Sequence[date] = (date(2024, 4, 30), date(2024, 5, 31)),
    folder: Folder | None = None,
) -> DataFrame:
    """Upsert all shipment rows in batches split at ``batch_ends``, and return the snapshot."""
    shipments_df = open_tables(spark, source)["shipments"]
    table = snapshot_table(
        spark, resolve_job_folder(spark, "snapshot", folder) / "shipment_snapshot"
    )
    for batch_df in split_by_filing_day(shipments_df, batch_ends):
        upsert_shipments(table, batch_df)
    return table.read()


def split_by_filing_day(df: DataFrame, batch_ends: Sequence[date]) -> list[DataFrame]:
    """Split rows by ingestion date into one batch per inclusive end date, plus one for all later rows."""
    batches = []
    for previous_end, end in pairwise([None, *sorted(batch_ends), None]):
        batch_df = df.filter(df.dt > previous_end) if previous_end else df
        batches.append(batch_df.filter(df.dt <= end) if end else batch_df)
    return batches
