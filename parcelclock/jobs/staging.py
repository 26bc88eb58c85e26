"""Jobs that each overwrite one of the report's four staging tables and return its rows."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelclock.paths import Folder, resolve_job_folder
from parcelclock.plans.report.lookups import STAGES
from parcelclock.sinks.staging import StagingArea
from parcelclock.sources import (
    DEFAULT_AS_OF,
    LOOKBACK_DAYS,
    Lookback,
    Source,
    open_tables,
)


def stage_tables(
    spark: SparkSession,
    source: Source,
    window: Lookback,
    folder: Folder | None,
    table_names: Iterable[str] = tuple(STAGES),
    resume: bool = False,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Rebuild staging tables in ``<folder>/staging``, or in a catalog database.

    With ``resume``, tables that a previous run completed for this window are reused.
    """
    tables = open_tables(spark, source)
    staging_area = StagingArea(
        spark,
        resolve_job_folder(spark, "report", folder) / "staging",
        str(window),
        database,
    )
    return staging_area.stage(
        {name: STAGES[name](tables, window) for name in table_names}, resume
    )


def stage_shipment_milestones(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    folder: Folder | None = None,
) -> DataFrame:
    """Stage each shipment's first delivery attempt and delivery timestamps, in local time."""
    return _stage_table(
        "shipment_milestones", spark, source, Lookback(as_of, days), folder
    )


def stage_item_availability(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    folder: Folder | None = None,
) -> DataFrame:
    """Stage each legacy order's distinct product count, and how many were ever found in stock."""
    return _stage_table(
        "item_availability", spark, source, Lookback(as_of, days), folder
    )


def stage_priority_orders(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    folder: Folder | None = None,
) -> DataFrame:
    """Stage the consumer priority orders ingested in the window, which form the report's base table."""
    return _stage_table("priority_orders", spark, source, Lookback(as_of, days), folder)


def stage_recent_shipments(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    folder: Folder | None = None,
) -> DataFrame:
    """Stage the shipment rows ingested in the window."""
    return _stage_table(
        "recent_shipments", spark, source, Lookback(as_of, days), folder
    )


def _stage_table(
    name: str,
    spark: SparkSession,
    source: Source,
    window: Lookback,
    folder: Folder | None,
) -> DataFrame:
    return stage_tables(spark, source, window, folder, [name])[name]
