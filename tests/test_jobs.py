"""Test batch job reruns, backfills and recovery from interruptions."""

import shutil
from datetime import date

import pytest

from parcelclock.jobs import merges, staging
from parcelclock.jobs.extracts import publish_order_sizes, report_rolling_overwrite
from parcelclock.jobs.nightly import (
    NoOrders,
    priority_report_daily_run,
    priority_report_full,
    run_report,
)
from parcelclock.plans.audits.keys import lookup_key_audit
from parcelclock.sinks.staging import StagingArea
from parcelclock.sinks.tables import WouldEmptyTable
from parcelclock.sources import DEFAULT_AS_OF, DEFAULT_WINDOW, open_tables
from parcelclock.sources.lookback import local_now
from tests.support.compare import assert_matches_spec, assert_same_rows, to_sorted_rows
from tests.support.stops import stopped_at
from tests.support.tables import (
    add_files,
    parse_time,
    make_df,
    make_task_log,
    make_order,
    make_shipment,
    task,
    write_tables,
)


def placed(order_id: str, placed_date: str, filed: str | None = None) -> dict:
    return make_order(
        order_id,
        order_placed_at=parse_time(placed_date),
        dt=date.fromisoformat(filed or placed_date),
    )


def test_nightly_job_defaults_to_today_and_can_keep_history(spark, tmp_path):
    today = str(local_now().date())
    orders = [placed("past", "2020-01-10"), placed("today", today)]
    orders.append(placed("straggler", "2020-01-10", filed=today))
    source = write_tables(tmp_path / "in", order_facts=orders)
    output_dir = tmp_path / "out"

    def run_and_get_order_ids(**options):
        return {
            row.order_id
            for row in run_report(spark, source, output_dir, **options).collect()
        }

    assert run_and_get_order_ids(as_of=date(2020, 1, 31), replay=True) == {"past"}
    assert run_and_get_order_ids(keep_history=True) == {"past", "today"}
    assert run_and_get_order_ids() == {"straggler", "today"}


def test_staging_table_is_fully_overwritten_on_each_run(spark, tmp_path):
    rows = [
        make_shipment(1, dt=date(2024, 5, 1)),
        make_shipment(2, dt=date(2024, 6, 23)),
    ]
    source = write_tables(tmp_path / "in", shipments=rows)
    for lookback_days, expected in ((60, [(1,), (2,)]), (7, [(2,)]), (6, [])):
        staged_df = staging.stage_recent_shipments(
            spark, source, DEFAULT_AS_OF, lookback_days, tmp_path
        )
        assert to_sorted_rows(staged_df, "shipment_id") == expected


def test_rerunning_latest_rolling_overwrite_is_idempotent(spark, messy_data, tmp_path):
    report_rolling_overwrite(spark, messy_data, folder=tmp_path)
    rerun_df = report_rolling_overwrite(
        spark, messy_data, [DEFAULT_AS_OF], folder=tmp_path
    )
    assert_matches_spec(rerun_df, "report_rolling_overwrite", messy_data)


def test_run_resumed_after_staging_failure_matches_uninterrupted_run(
    spark, messy_data, tmp_path
):
    expected_df = publish_order_sizes(
        spark, messy_data, DEFAULT_WINDOW, tmp_path / "unbroken"
    )
    output_dir = tmp_path / "stopped"
    with stopped_at(
        StagingArea, "_write", lambda _, name, df: name == "item_availability"
    ):
        publish_order_sizes(spark, messy_data, DEFAULT_WINDOW, output_dir)
    assert not (output_dir / "order_sizes").exists()
    completed_files = set(output_dir.glob("staging/*/*.parquet"))
    # Simulate a partial write by the interrupted third stage with a corrupt Parquet file.
    (output_dir / "staging" / "item_availability").mkdir()
    (output_dir / "staging" / "item_availability" / "part-0.parquet").write_text(
        "half a file"
    )

    assert_same_rows(
        publish_order_sizes(spark, messy_data, DEFAULT_WINDOW, output_dir), expected_df
    )
    assert completed_files and completed_files < set(
        output_dir.glob("staging/*/*.parquet")
    )


def test_incremental_merge_reads_new_logs_and_skips_initial_load_partitions(
    spark, tmp_path
):
    initial_date = date(2024, 6, 10)
    next_date = date(2024, 6, 11)
    source = write_tables(
        tmp_path / "in",
        trip_tasks=[task(task_id) for task_id in (1, 2, 3)],
        task_logs=[
            make_task_log(task_id, "COMPLETED", "2024-06-10 10:00:00", dt=initial_date)
            for task_id in (1, 2)
        ],
    )

    def run_merge():
        merged_df = merges.milestone_incremental_merge(
            spark, source, initial_date, tmp_path / "out"
        )
        return to_sorted_rows(
            merged_df, "shipment_id", "actual_delivered_time", "change_type"
        )

    assert [change_type for *_, change_type in run_merge()] == [
        "unchanged",
        "unchanged",
    ]
    new_logs = [
        make_task_log(1, "COMPLETED", "2024-06-01 10:00:00", dt=initial_date),
        make_task_log(2, "COMPLETED", "2024-06-09 10:00:00", dt=next_date),
        make_task_log(3, "STARTED", "2024-06-11 10:00:00", dt=next_date),
    ]
    add_files(source, {"task_logs": new_logs})
    expected = [
        (1, parse_time("2024-06-10 15:30"), "unchanged"),
        (2, parse_time("2024-06-09 15:30"), "updated"),
        (3, None, "inserted"),
    ]
    assert run_merge() == expected
    assert run_merge() == expected


def test_incremental_merge_resumes_from_last_merged_partition(spark, tmp_path):
    def make_completed_log(task_id, day):
        return make_task_log(
            task_id, "COMPLETED", "2024-06-10 10:00:00", dt=date(2024, 6, day)
        )

    tasks = [task(task_id) for task_id in range(1, 6)]
    source = write_tables(
        tmp_path / "in", trip_tasks=tasks, task_logs=[make_completed_log(1, 15)]
    )
    merges.milestone_incremental_merge(spark, source, folder=tmp_path / "out")
    add_files(
        source,
        {
            "task_logs": [
                make_completed_log(2, 14),
                make_completed_log(3, 15),
                make_completed_log(4, 16),
            ]
        },
    )
    merged_df = merges.milestone_incremental_merge(
        spark, source, folder=tmp_path / "out"
    )
    assert to_sorted_rows(merged_df, "shipment_id") == [(1,), (3,), (4,)]


def test_change_detection_does_not_require_superseded_directories(spark, tmp_path):
    table = merges.milestone_table(spark, tmp_path / "all")
    table.fan_in = 2
    for shipment_id in range(5):
        table.upsert(make_df(spark, table.schema.toDDL(), [(shipment_id, None, None)]))

    def copy_table_without(excluded_dirs, name):
        ignore_excluded = shutil.ignore_patterns(*(path.name for path in excluded_dirs))
        copy_dir = shutil.copytree(
            tmp_path / "all", tmp_path / name, ignore=ignore_excluded
        )
        return merges.milestone_table(spark, copy_dir)

    changes_df = merges.get_milestone_changes(
        copy_table_without(table.superseded(), "kept"), since_batch=1
    )
    assert to_sorted_rows(
        changes_df.filter("change_type = 'unchanged'"), "shipment_id"
    ) == [(0,)]
    with pytest.raises(FileNotFoundError, match="no longer holds batch 0"):
        copy_table_without(table.superseded(keep_before=[]), "gone").read(before=1)


@pytest.mark.parametrize(
    "publish", [run_report, priority_report_daily_run, priority_report_full]
)
def test_empty_window_does_not_overwrite_report(spark, tmp_path, publish):
    source = write_tables(tmp_path / "in", order_facts=[placed("1", "2024-06-01")])
    publish(spark, source, folder=tmp_path, as_of=DEFAULT_AS_OF)
    with pytest.raises((NoOrders, WouldEmptyTable)):
        publish(spark, source, folder=tmp_path, as_of=date(2025, 6, 30))
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "priority_report")), "order_id"
    ) == [("1",)]


def test_snapshot_upsert_is_idempotent_and_order_independent(
    spark, messy_data, tmp_path
):
    shipments_df = open_tables(spark, messy_data)["shipments"]
    batches = merges.split_by_filing_day(
        shipments_df, [date(2024, 5, 1), date(2024, 6, 10)]
    )
    table = merges.snapshot_table(spark, tmp_path)
    for batch_index in (2, 0, 1, 0):
        merges.upsert_shipments(table, batches[batch_index])
    assert_matches_spec(table.read(), "shipment_snapshot_upsert", messy_data)


def test_strict_key_audit_raises_for_lookups_with_duplicate_keys(spark, tmp_path):
    source = write_tables(
        tmp_path, shipments=[make_shipment(1)], partners=[{"partner_id": 1}]
    )
    assert lookup_key_audit(spark, source, strict=True).count() == 6
    add_files(source, {"partners": [{"partner_id": 1}]})
    with pytest.raises(ValueError, match=r"keys repeat in partners\.partner_id$"):
        lookup_key_audit(spark, source, strict=True)
