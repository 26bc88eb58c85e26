"""Refresh the published report by rebuilding only the partitions affected by newly ingested rows."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, lit

from parcelclock.entities.money import get_guarantee_credits
from parcelclock.entities.orders import reported_orders, text_order_id
from parcelclock.functions.flags import null_safe_isin
from parcelclock.functions.times import day_of
from parcelclock.jobs.marks import FilingWatermark
from parcelclock.jobs.nightly import REPORT_TABLE
from parcelclock.operators.unions import union_all
from parcelclock.paths import Folder, resolve_job_folder
from parcelclock.plans.report.full import priority_report
from parcelclock.plans.report.lookups import ReportSources
from parcelclock.sinks.tables import FolderTable
from parcelclock.sources import (
    DEFAULT_AS_OF,
    DEFAULT_WINDOW,
    Lookback,
    Source,
    Tables,
    open_tables,
)

# Array columns whose elements have their own ingestion date, by table.
_DATED_ARRAY_COLUMNS = {"customer_orders": "cashbacks", "child_orders": "order_items"}
_LAST_TWO_WEEK_ENDS = (DEFAULT_AS_OF - timedelta(days=7), DEFAULT_AS_OF)
_DELIVERIES_SCHEMA = """
    order_id string, delivered_time timestamp_ntz, last_mile_first_attempt_time timestamp_ntz, dt date
"""


class IncrementalReport:
    """An incrementally refreshed report over all data ingested since a fixed start date.

    The window is append-only, so an order-date partition can change only if a new row joins to one of
    its orders. Partners have no ingestion date, so changing them requires a full rebuild.
    """

    def __init__(
        self, spark: SparkSession, source: Source, start: date, folder: Folder | None
    ):
        self.tables = dict(open_tables(spark, source))
        self.start = start
        folder = resolve_job_folder(spark, "report", folder)
        self.table = FolderTable(spark, folder / REPORT_TABLE)
        self._mark = FilingWatermark(folder / f"refreshed_from_{start}")

    def refresh(self, as_of: date) -> set[date | None]:
        """Apply the rows ingested through ``as_of``, a completed day, and return the order dates rebuilt.

        The first call publishes the whole table and returns an empty set. The watermark advances last,
        so an interrupted refresh can safely be rerun.
        """
        last_processed = self._mark.day()
        affected_dates = set()
        if last_processed and as_of <= last_processed:
            return affected_dates
        snapshots = get_tables_as_of(self.tables, as_of)
        window = Lookback(as_of, (as_of - self.start).days)
        if not last_processed:
            self.table.replace_all(priority_report(ReportSources(snapshots, window)))
        elif affected_dates := find_affected_days(snapshots, window, last_processed):
            orders_df = snapshots["order_facts"].filter(
                null_safe_isin(day_of("order_placed_at"), affected_dates)
            )
            sources = ReportSources(snapshots | {"order_facts": orders_df}, window)
            self.table.switch_days(priority_report(sources))
        self._mark.advance(as_of)
        return affected_dates


def get_tables_as_of(tables: Tables, as_of: date) -> dict[str, DataFrame]:
    """Return table snapshots at the end of ``as_of``, excluding later rows and array elements."""
    snapshots = {
        name: Lookback(as_of, closed=True).filed(df) for name, df in tables.items()
    }
    for name, array_col in _DATED_ARRAY_COLUMNS.items():
        filtered_array = F.filter(
            array_col, lambda entry: coalesce(entry.dt <= as_of, lit(True))
        )
        snapshots[name] = snapshots[name].withColumn(array_col, filtered_array)
    return snapshots


def find_affected_days(
    tables: Tables, window: Lookback, last_processed: date
) -> set[date | None]:
    """Return the order dates of reported orders that join to a row ingested after ``last_processed``."""

    def get_new_rows(name: str) -> DataFrame:
        is_new = col("dt") > last_processed
        if name in _DATED_ARRAY_COLUMNS:
            is_new |= exists(
                _DATED_ARRAY_COLUMNS[name], lambda entry: entry.dt > last_processed
            )
        return tables[name].filter(is_new)

    def lookup_by_keys(
        key_dfs: Sequence[DataFrame], lookup_df: DataFrame, target_col: Column | str
    ) -> DataFrame:
        """Map keys to ``target_col``, deduplicating both sides so a hot key yields one row per target value."""
        (join_key,) = key_dfs[0].columns
        mapping_df = (
            lookup_df.select(col(join_key).alias("_from"), target_col)
            .dropna(subset="_from")
            .distinct()
        )
        return mapping_df.join(
            union_all(key_dfs).toDF("_from").distinct(), "_from", "semi"
        ).drop("_from")

    logged_shipments_df = lookup_by_keys(
        [get_new_rows("task_logs").select("task_id")],
        tables["trip_tasks"],
        "shipment_id",
    )
    note_ids_df = get_new_rows("quantity_logs").selectExpr("medicine_notes_id AS id")
    shipments_df = window.scan(tables["shipments"])
    reference_ids = [
        get_new_rows("shipments").select("reference_id"),
        lookup_by_keys(
            [logged_shipments_df, get_new_rows("trip_tasks").select("shipment_id")],
            shipments_df,
            "reference_id",
        ),
        lookup_by_keys(
            [get_new_rows("first_mile_logs").select("lbn")],
            shipments_df,
            "reference_id",
        ),
    ]
    order_ids = [
        get_new_rows("medicine_notes").select(text_order_id()),
        lookup_by_keys([note_ids_df], tables["medicine_notes"], text_order_id()),
        get_new_rows("customer_orders").select(text_order_id()),
        get_new_rows("child_orders").selectExpr("external_id AS order_id"),
        get_guarantee_credits(get_new_rows("wallet_transactions")).select("order_id"),
    ]
    parent_ids = [
        get_new_rows("customer_orders").selectExpr("order_id AS parent_order_id")
    ]
    external_ids = [get_new_rows("warehouse_orders").select("external_order_id")]

    orders_df = reported_orders(tables, window)
    order_date = day_of("order_placed_at").alias("placed")
    matched_dfs = [
        lookup_by_keys(key_dfs, orders_df, order_date)
        for key_dfs in (reference_ids, order_ids, parent_ids, external_ids)
    ]
    affected_df = union_all(
        [orders_df.filter(col("dt") > last_processed).select(order_date), *matched_dfs]
    )
    return {row.placed for row in affected_df.distinct().collect()}


def report_incremental_refresh(
    spark: SparkSession,
    source: Source,
    run_dates: Sequence[date] = _LAST_TWO_WEEK_ENDS,
    start: date = DEFAULT_WINDOW.start,
    folder: Folder | None = None,
) -> DataFrame:
    """Refresh the report for each run date and return its orders, flagging those in rebuilt partitions."""
    report = IncrementalReport(spark, source, start, folder)
    rebuilt_dates = set().union(*map(report.refresh, run_dates))
    return (
        report.table.read(_DELIVERIES_SCHEMA)
        .groupBy("order_id", "dt")
        .agg(
            F.max("delivered_time").alias("delivered_time"),
            F.min("last_mile_first_attempt_time").alias("first_attempt_time"),
        )
        .withColumn("rebuilt", null_safe_isin("dt", rebuilt_dates))
    )
