"""Data quality checks that a new report must pass before it replaces the live table."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from parcelclock.jobs.nightly import REPORT_TABLE
from parcelclock.operators.counting import count_distinct_by_group
from parcelclock.paths import Folder, resolve_job_folder
from parcelclock.plans.report.full import priority_report
from parcelclock.plans.report.lookups import ReportSources
from parcelclock.sinks.keyed import KeyedTable
from parcelclock.sinks.tables import FolderTable
from parcelclock.sources import Lookback, Source, open_tables

PUBLISHED = "published"
EMPTY = "empty"
TOO_FEW_DELIVERED = "too_few_delivered"
MIN_DELIVERED_RATIO = 0.75

_RUNS_SCHEMA = """
    run_number int, as_of date, orders bigint, delivered bigint, outcome string, live_run int,
    live_orders bigint, candidate string
"""


class PublishGate:
    """Write-audit-publish gate that protects the dashboard from empty windows and stalled shipment feeds.

    A candidate report is written to a separate directory and audited from its files. If it passes, the
    same files are promoted to the live table; otherwise they are left in place for inspection.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder | None = None,
        least_delivered_share: float = MIN_DELIVERED_RATIO,
    ):
        self.spark = spark
        self.least_delivered_share = least_delivered_share
        self.folder = resolve_job_folder(spark, "report", folder)
        self.live = FolderTable(spark, self.folder / REPORT_TABLE)
        self._runs = KeyedTable(
            spark, self.folder / "publish_runs", _RUNS_SCHEMA, lambda df: df
        )

    def runs(self) -> DataFrame:
        """Return the audit log: each run's counts, ``outcome``, resulting live state and candidate path."""
        return self._runs.read()

    def offer(self, source: Source, window: Lookback) -> str:
        """Build a window's report, publish it if it passes the checks, and log and return the outcome."""
        run_number = self._runs.next_batch() + 1
        candidate_path = (
            self.folder / "candidates" / f"run-{run_number}-{uuid.uuid4().hex[:8]}"
        )
        candidate = FolderTable(self.spark, candidate_path)
        candidate.replace_all(
            priority_report(ReportSources(open_tables(self.spark, source), window))
        )

        order_count, delivered_count = _count_total_and_delivered_orders(candidate)
        if not order_count:
            outcome = EMPTY
        elif delivered_count < self.least_delivered_share * order_count:
            outcome = TOO_FEW_DELIVERED
        else:
            outcome = PUBLISHED
            self.live.take_over(candidate)

        live_run = (
            run_number
            if outcome == PUBLISHED
            else self.runs().agg(F.max("live_run")).first()[0]
        )
        live_count, _ = _count_total_and_delivered_orders(self.live)
        row = (
            run_number,
            window.as_of,
            order_count,
            delivered_count,
            outcome,
            live_run,
            live_count,
            str(candidate_path),
        )
        fields = zip(row, self._runs.schema)
        columns = [
            lit(value).cast(field.dataType).alias(field.name) for value, field in fields
        ]
        self._runs.upsert(self.spark.range(0, 1, numPartitions=1).select(columns))
        return outcome


def _count_total_and_delivered_orders(report: FolderTable) -> tuple[int, int]:
    """Return the distinct counts of all orders and delivered orders in a report table."""
    if not report.path.exists():
        return 0, 0
    report_df = report.read("order_id string, delivered_order_id string, dt date")
    is_delivered = isnotnull("delivered_order_id")
    return tuple(
        count_distinct_by_group(
            report_df, [], "order_id", "orders", delivered=is_delivered
        ).first()
    )
