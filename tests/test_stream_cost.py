"""A small batch reads about the same number of rows regardless of history size."""

import json
from collections.abc import Callable
from pathlib import Path

import pytest

from parcelclock.catalog import STREAMS
from tests.support.tables import (
    add_files,
    parse_time,
    make_wallet_credit,
    make_task_log,
    make_order,
    make_shipment,
    task,
    write_tables,
)

NOON = parse_time("2024-06-01 12:00")
ROW_FACTORIES = {
    "order_facts": lambda n: make_order(
        str(n), committed_expected_delivery_date=parse_time("2024-06-01 11:00")
    ),
    "shipments": lambda n: make_shipment(n, delivered_time=NOON),
    "trip_tasks": task,
    "task_logs": lambda n: make_task_log(n, "COMPLETED", "2024-06-01 05:00:00"),
    "medicine_notes": lambda n: {"id": n, "order_id": n, "ucode": "U"},
    "quantity_logs": lambda n: {
        "medicine_notes_id": n,
        "availability": 1,
        "logged_at": NOON,
    },
    "child_orders": lambda n: {"id": n, "external_id": str(n)},
    "wallet_transactions": lambda n: make_wallet_credit(n, f" {n}"),
}
STREAMED_AND_STATIC_TABLES = {
    "overdue_orders": (["order_facts", "shipments"], []),
    "task_completions": (["trip_tasks", "task_logs"], []),
    "item_availability": (["quantity_logs"], ["medicine_notes"]),
    "wallet_credits": (["wallet_transactions"], ["child_orders"]),
    "shipment_milestones": (["task_logs"], ["trip_tasks"]),
    "hourly_task_status": (["task_logs"], []),
}


def count_rows_read(spark, action: Callable[[], object], log_dir: Path) -> int:
    """Run the action and count the rows its tasks read from files, using a dedicated event log."""
    log_dir.mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    action()
    sc.listenerBus().waitUntilEmpty()
    sc.removeSparkListener(listener)
    listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def measure_small_batch_cost(
    spark, work_dir: Path, job_name: str, history_size: int
) -> int:
    streamed_tables, static_tables = STREAMED_AND_STATIC_TABLES[job_name]
    history = {
        table: [ROW_FACTORIES[table](n) for n in range(history_size)]
        for table in streamed_tables + static_tables
    }
    source = write_tables(work_dir / "in", **history)
    STREAMS[job_name](spark, source, work_dir / "job").run()
    for row_id in (4321, 2345):
        add_files(
            source, {table: [ROW_FACTORIES[table](row_id)] for table in streamed_tables}
        )
        rows_read = count_rows_read(
            spark,
            STREAMS[job_name](spark, source, work_dir / "job").run,
            work_dir / str(row_id),
        )
    return rows_read


@pytest.mark.parametrize("name", STREAMED_AND_STATIC_TABLES)
def test_rows_read_per_batch_do_not_scale_with_history_size(spark, tmp_path, name):
    short_history_cost, long_history_cost = (
        measure_small_batch_cost(spark, tmp_path / str(n), name, n)
        for n in (5_000, 50_000)
    )
    assert 0 < long_history_cost < 1.5 * short_history_cost


def test_static_table_is_reloaded_when_its_files_change(spark, tmp_path):
    source = write_tables(tmp_path / "in")
    job = STREAMS["shipment_milestones"](spark, source, tmp_path / "job")
    for row_id in range(3):
        add_files(
            source,
            {
                table: [ROW_FACTORIES[table](row_id)]
                for table in ("trip_tasks", "task_logs")
            },
        )
        assert job.run().count() == row_id + 1
