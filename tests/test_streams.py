"""Streaming jobs produce the same final table regardless of batch boundaries and restarts."""

from datetime import date

import pytest

from parcelclock.catalog import STREAMS
from parcelclock.sources import DatabaseTables, FolderTables, open_tables
from parcelclock.streaming.completions import TaskCompletions
from parcelclock.streaming.overdue import OverdueOrders
from parcelclock.streaming.task_activity import HourlyTaskStatus, TaskActivityBursts
from tests.support.compare import assert_matches_spec, to_sorted_rows
from tests.support.tables import (
    add_files,
    parse_time,
    make_task_log,
    make_order,
    make_shipment,
    task,
    write_tables,
)

STREAMED_TABLES = {
    "shipment_milestones": ["task_logs"],
    "first_mile_state": ["first_mile_logs"],
    "hourly_task_status": ["task_logs"],
    "task_activity_bursts": ["task_logs"],
    "task_completions": ["trip_tasks", "task_logs"],
    "wallet_credits": ["wallet_transactions"],
    "item_availability": ["quantity_logs"],
    "overdue_orders": ["order_facts", "shipments"],
}


@pytest.mark.parametrize("place", ["folder", "catalog"])
def test_reads_date_partitioned_source(spark, messy_data, tmp_path, place):
    folder_tables = FolderTables(spark, tmp_path)
    logs_df = open_tables(spark, messy_data)["task_logs"]
    logs_df.write.saveAsTable(
        f"logs_by_{place}", partitionBy="dt", path=str(folder_tables.path("task_logs"))
    )
    catalog_tables = DatabaseTables(spark, "default", {"task_logs": f"logs_by_{place}"})
    hourly_df = HourlyTaskStatus(
        spark, folder_tables if place == "folder" else catalog_tables
    ).run()
    assert_matches_spec(hourly_df, "stream_hourly_task_status", messy_data)


@pytest.fixture
def source(spark, tmp_path):
    return write_tables(tmp_path / "in")


def test_overdue_alert_is_opened_updated_and_retracted(spark, source, tmp_path):
    job = OverdueOrders(spark, source, tmp_path / "job")
    noon = parse_time("2024-06-01 12:00")
    add_files(
        source, {"order_facts": [make_order(committed_expected_delivery_date=noon)]}
    )
    assert to_sorted_rows(job.run()) == [("1", noon, None, "open")]
    assert to_sorted_rows(job.result(clock=noon)) == []
    add_files(
        source,
        {"shipments": [make_shipment(delivered_time=parse_time("2024-06-01 13:00"))]},
    )
    assert to_sorted_rows(job.run(), "alert_state") == [("settled_late",)]
    add_files(source, {"shipments": [make_shipment(delivered_time=noon)]})
    assert to_sorted_rows(job.run()) == []


def test_timed_out_task_is_corrected_by_late_arriving_log(spark, source, tmp_path):
    job = TaskCompletions(spark, source, tmp_path / "job")
    early_log = make_task_log(2, "CANCELLED", "2024-06-01 04:00:00")
    add_files(source, {"trip_tasks": [task(1), task(3)], "task_logs": [early_log]})
    assert to_sorted_rows(job.run(), "task_id", "outcome") == [
        (1, "TIMED_OUT"),
        (3, "TIMED_OUT"),
    ]
    logs = [
        make_task_log(1, "COMPLETED", "2024-06-01 08:00:00"),
        make_task_log(3, "COMPLETED", "2024-06-01 08:00:01"),
    ]
    add_files(source, {"trip_tasks": [task(2)], "task_logs": logs})
    outcomes = to_sorted_rows(job.run(), "task_id", "outcome")
    assert outcomes == [(1, "COMPLETED"), (2, "CANCELLED"), (3, "TIMED_OUT")]


def test_deduplicates_replays_and_quarantines_late_or_invalid_logs(
    spark, source, tmp_path
):
    event = make_task_log(1, "STARTED", "2024-05-31 18:30:00")
    add_files(
        source,
        {"task_logs": [event, make_task_log(2, "STARTED", "2024-06-01 18:30:00")]},
    )
    add_files(
        source,
        {
            "task_logs": [
                make_task_log(3, None, "2024-06-03 18:29:59.9", dt=date(2024, 6, 3))
            ]
        },
    )
    job = HourlyTaskStatus(spark, source, tmp_path / "job")
    job.run()
    later_logs = [
        event,
        make_task_log(1, "STARTED", "2024-05-31 18:45:00"),
        make_task_log(4, "STARTED", None),
    ]
    add_files(
        source, {"task_logs": [row | {"dt": date(2024, 6, 3)} for row in later_logs]}
    )
    add_files(source, {"task_logs": [event | {"dt": date(2024, 6, 4)}]})
    assert to_sorted_rows(job.run()) == [
        (parse_time("2024-06-01 00:00"), "STARTED", 2, 1),
        (parse_time("2024-06-03 23:00"), None, 1, 1),
    ]
    quarantined_rows = to_sorted_rows(job.set_aside(), "task_id", "reason")
    assert quarantined_rows == [(1, "late"), (2, "future_dated"), (4, "unreadable")]


def test_late_event_merges_two_bursts(spark, source, tmp_path):
    for status, time in (
        ("STARTED", "04:00"),
        ("STARTED", "05:00"),
        ("POSTPONED", "04:30"),
    ):
        add_files(
            source, {"task_logs": [make_task_log(1, status, f"2024-06-01 {time}:00")]}
        )
    tables = FolderTables(spark, source, stream_options={"maxFilesPerTrigger": "1"})
    job = TaskActivityBursts(spark, tables, tmp_path / "job")
    assert to_sorted_rows(job.run()) == [
        (1, parse_time("2024-06-01 09:30"), parse_time("2024-06-01 10:30"), 3, 1)
    ]
    assert job.table.next_batch() >= 3


def test_counts_out_of_order_day_and_ignores_its_replay(spark, source, tmp_path):
    job = TaskActivityBursts(spark, source, tmp_path / "job")
    for day, expected_bursts in ((20, 1), (1, 2), (21, 3), (1, 3)):
        task_log = make_task_log(
            1, "STARTED", f"2024-06-{day:02} 04:00:00", dt=date(2024, 6, day)
        )
        add_files(source, {"task_logs": [task_log]})
        assert to_sorted_rows(job.run(), "events") == [(1,)] * expected_bursts


@pytest.mark.parametrize("name", ["hourly_task_status", "task_activity_bursts"])
def test_matches_spec_when_multi_file_partitions_are_read_in_batches(
    spark, messy_data, tmp_path, name
):
    tables = FolderTables(spark, tmp_path, stream_options={"maxFilesPerTrigger": "32"})
    logs_df = open_tables(spark, messy_data)["task_logs"]
    logs_df.repartition(8).write.parquet(
        str(tables.path("task_logs")), partitionBy="dt"
    )
    job = STREAMS[name](spark, tables)
    assert_matches_spec(job.run(), f"stream_{name}", messy_data)
    assert job.table.next_batch() > 2
