"""Nightly job that publishes the priority-delivery report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, when

from parcelclock.jobs.staging import stage_tables
from parcelclock.operators.unions import union_all
from parcelclock.paths import Folder, resolve_job_folder
from parcelclock.plans.report.full import compute_control_totals, priority_report
from parcelclock.plans.report.lookups import ReportSources
from parcelclock.sinks.tables import DailyTable, FolderTable
from parcelclock.sources import (
    DEFAULT_AS_OF,
    LOOKBACK_DAYS,
    Lookback,
    Source,
    open_tables,
)
from parcelclock.sources.lookback import local_now

REPORT_TABLE = "priority_report"

# Maps each staging table to its role and the ID column used for distinct counts.
_STAGED_TABLES = {
    "priority_orders": ("orders", "order_id"),
    "recent_shipments": ("shipments", "shipment_id"),
    "shipment_milestones": ("milestones", "shipment_id"),
    "item_availability": ("availability", "order_id"),
}


class NoOrders(RuntimeError):
    """Raised when the window has no orders, which usually means a wrong date or a missing feed."""


def run_report(
    spark: SparkSession,
    source: Source,
    folder: Folder | None = None,
    as_of: date | None = None,
    days: int = LOOKBACK_DAYS,
    *,
    target: DailyTable | None = None,
    staging_database: str | None = None,
    keep_history: bool = False,
    resume: bool = False,
    replay: bool = False,
    estimate_as_fallback: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Build the four staging tables, publish the report, and return the published table.

    Args:
        as_of: The last day of the lookback window; today by default.
        target: The table to publish to; ``<folder>/priority_report`` by default.
        staging_database: Stage into this catalog database, where analysts can query the tables.
        keep_history: Overwrite only the window's order-date partitions, not the whole table.
        resume: Reuse the staging tables completed by an interrupted run of the same window.
        replay: End the window at ``as_of``, to backfill a past date without later data.
        estimate_as_fallback: Evaluate orders without a committed time against their original estimate.
        allow_empty: Publish even if the window has no orders, leaving the table empty.
    """
    window = Lookback(as_of or local_now().date(), days, closed=replay)
    folder = resolve_job_folder(spark, "report", folder)
    target = target or FolderTable(spark, folder / REPORT_TABLE)

    tables = open_tables(spark, source, validate=True)
    staged_tables = stage_tables(
        spark, tables, window, folder, resume=resume, database=staging_database
    )
    if not allow_empty and staged_tables["priority_orders"].isEmpty():
        raise NoOrders(
            f"no priority order was filed from {window.start} on; nothing was published"
        )
    report_df = priority_report(
        ReportSources(tables, window, staged_tables), estimate_as_fallback
    )
    if keep_history:
        publish_window(report_df, target, window)
    else:
        target.replace_all(report_df, allow_empty)
    return target.read(report_df.schema)


def publish_window(df: DataFrame, target: DailyTable, window: Lookback) -> None:
    """Overwrite the window's order-date partitions present in ``df``, preserving older history.

    Late-arriving orders, placed before the window but ingested within it, are excluded: the run sees
    only those orders for their date, and would overwrite a complete partition with partial data.
    """
    target.replace_days(df.filter(df.dt >= window.start))


def summarize_catalog(
    spark: SparkSession, staging_database: str, report_table: str
) -> DataFrame:
    """Return the row count (staging only), distinct ID count and file format of a run's catalog tables."""

    def summarize_table(table: str, role: str, key: str) -> DataFrame:
        provider_df = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(
            "col_name = 'Provider'"
        )
        return spark.table(table).agg(
            lit(role).alias("table_role"),
            when(lit(table != report_table), count("*")).alias("staged_rows"),
            count_distinct(key).alias("ids"),
            lit(provider_df.first().data_type.lower()).alias("file_format"),
        )

    summaries = [
        summarize_table(f"{staging_database}.{name}", *spec)
        for name, spec in _STAGED_TABLES.items()
    ]
    return union_all([*summaries, summarize_table(report_table, "report", "order_id")])


def priority_report_daily_run(
    spark: SparkSession,
    source: Source,
    as_of: date | None = DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    folder: Folder | None = None,
) -> DataFrame:
    """Run the nightly job and return daily control totals from the published table.

    Pass ``as_of=None`` to run for today, as ``run_report`` does by default. A window without orders
    returns no totals, or raises ``NoOrders`` if the folder already contains a report.
    """
    folder = resolve_job_folder(spark, "report", folder)
    is_target_empty = FolderTable(spark, folder / REPORT_TABLE).is_empty()
    return compute_control_totals(
        run_report(spark, source, folder, as_of, days, allow_empty=is_target_empty)
    )


def priority_report_full(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    folder: Folder | None = None,
) -> DataFrame:
    """Build the whole report in one plan, without staging; overwrite its table and return it."""
    report_df = priority_report(
        ReportSources(open_tables(spark, source), Lookback(as_of, days))
    )
    target = FolderTable(
        spark, resolve_job_folder(spark, "report", folder) / REPORT_TABLE
    )
    target.replace_all(report_df)
    return target.read(report_df.schema)
