"""Tests for the publish gate, incremental refresh, status history and table comparison."""

from datetime import date
from decimal import Decimal

import pytest

from parcelclock.jobs.gate import PublishGate
from parcelclock.jobs.migration import TablesDiffer, compare_tables
from parcelclock.jobs.refresh import (
    get_tables_as_of,
    report_incremental_refresh,
    find_affected_days,
)
from parcelclock.jobs.status_history import StatusHistory, shipment_status_history
from parcelclock.paths import SharedPath
from parcelclock.sinks.keyed import ReplacingTable
from parcelclock.sources import (
    DEFAULT_AS_OF,
    DEFAULT_WINDOW,
    SchemaMismatch,
    open_tables,
)
from tests.support.compare import to_sorted_rows
from tests.support.stops import stopped_at
from tests.support.tables import (
    add_files,
    parse_time,
    make_wallet_credit,
    make_df,
    make_task_log,
    make_order,
    make_shipment,
    task,
    write_tables,
)

APPLIED = date(2024, 6, 23)
NEW = date(2024, 6, 25)


def test_gate_publishes_only_valid_reports(spark, tmp_path):
    gate = PublishGate(spark, tmp_path / "gate")

    def submit_report(num_orders: int, num_delivered: int) -> str:
        source = write_tables(
            tmp_path / f"{num_orders}-{num_delivered}",
            order_facts=[make_order(str(n)) for n in range(num_orders)],
            shipments=[
                make_shipment(n, delivered_time=parse_time("2024-06-01 12:00"))
                for n in range(num_delivered)
            ]
            * 2,
        )
        return gate.offer(source, DEFAULT_WINDOW)

    assert [submit_report(0, 0), submit_report(4, 3), submit_report(7, 5)] == [
        "empty",
        "published",
        "too_few_delivered",
    ]
    *runs, rejected_run = to_sorted_rows(gate.runs().drop("as_of", "outcome"))
    assert [run[:5] for run in (*runs, rejected_run)] == [
        (1, 0, 0, None, 0),
        (2, 4, 3, 2, 4),
        (3, 7, 5, 2, 4),
    ]
    assert spark.read.parquet(rejected_run[-1]).count() == 12

    with stopped_at(SharedPath, "move_to", lambda path, _: "/candidates/" in str(path)):
        submit_report(5, 5)
    assert gate.live.read().count() == 10


def test_new_rows_in_any_source_affect_only_their_order_dates(spark, tmp_path):
    def make_order_on_day(n):
        join_keys = {"parent_order_id": 100 + n, "external_order_id": n}
        return make_order(
            str(n), order_placed_at=parse_time(f"2024-05-{n:02}"), **join_keys
        )

    new = {"dt": NEW}
    future = {"dt": date(2024, 7, 1)}
    source = write_tables(
        tmp_path,
        order_facts=[
            *map(make_order_on_day, range(1, 18)),
            make_order_on_day(1) | new,
            make_order("99") | new,
        ],
        shipments=[
            make_shipment(2) | new,
            *(make_shipment(n, lbn=f"L{n}") for n in (3, 4, 5, 15)),
            make_shipment(16) | future,
        ],
        trip_tasks=[task(3) | new, task(4), task(15)],
        task_logs=[
            make_task_log(4, "COMPLETED", None) | new,
            make_task_log(15, "COMPLETED", None),
        ],
        first_mile_logs=[{"lbn": "L5"} | new, {"lbn": None} | new],
        warehouse_orders=[{"external_order_id": 6} | new],
        medicine_notes=[{"id": 7, "order_id": 7} | new, {"id": 8, "order_id": 8}],
        quantity_logs=[{"medicine_notes_id": 8} | new],
        customer_orders=[
            {"order_id": 109} | new,
            {"order_id": 10} | new,
            {"order_id": 11, "cashbacks": [(1, "25", NEW)]},
            {"order_id": 17, "cashbacks": [(1, "25", future["dt"])]},
        ],
        child_orders=[
            {"id": 12, "external_id": "12"} | new,
            {"id": 13, "external_id": "13", "order_items": [None, (1, "JIT", NEW)]},
        ],
        wallet_transactions=[make_wallet_credit(1, " 14") | new],
    )
    snapshot = get_tables_as_of(open_tables(spark, source), DEFAULT_AS_OF)
    expected = {None, *(date(2024, 5, day) for day in range(1, 15))}
    assert find_affected_days(snapshot, DEFAULT_WINDOW, APPLIED) == expected


def test_late_logs_split_and_merge_status_periods_after_interrupted_run(
    spark, tmp_path
):
    def make_status_log(task_id, status, hour, day):
        return make_task_log(
            task_id, status, f"2024-06-01 0{hour}:30:00", dt=date(2024, 6, day)
        )

    initial_logs = [
        make_status_log(1, "A", 1, 1),
        make_status_log(1, "A", 3, 1),
        make_status_log(3, "A", 1, 1),
    ]
    initial_logs += [
        make_status_log(2, "B", 1, 1),
        make_status_log(2, "A", 2, 1),
        make_status_log(2, "B", 3, 1),
    ]
    source = write_tables(
        tmp_path / "in", trip_tasks=[task(1), task(2), task(3)], task_logs=initial_logs
    )
    assert shipment_status_history(spark, source, folder=tmp_path).count() == 5

    add_files(
        source,
        {"task_logs": [make_status_log(1, "B", 2, 11), make_status_log(2, "B", 2, 11)]},
    )
    with stopped_at(ReplacingTable, "upsert"):
        shipment_status_history(spark, source, folder=tmp_path)
    seven_am, eight_am, nine_am = (
        parse_time(f"2024-06-01 0{hour}:00") for hour in (7, 8, 9)
    )
    assert to_sorted_rows(shipment_status_history(spark, source, folder=tmp_path)) == [
        (1, "A", seven_am, eight_am),
        (1, "A", nine_am, None),
        (1, "B", eight_am, nine_am),
        (2, "B", seven_am, None),
        (3, "A", seven_am, None),
    ]
    snapshot_df = StatusHistory(spark, tmp_path).status_at("2024-06-01 08:00:00")
    assert to_sorted_rows(snapshot_df, "shipment_id", "status") == [
        (1, "B"),
        (2, "B"),
        (3, "A"),
    ]


def test_tables_are_compared_as_multisets(spark, tmp_path):
    schema = "k int, b string, a decimal(4,1)"
    one = Decimal(1)
    common_rows = [(0, None, None), (0, None, None), (3, "x", one)]
    old = make_df(
        spark,
        schema,
        [*common_rows, (1, "x", one), (None, "x", None), (4, "x", one), (4, "y", None)],
    )
    new = [
        *common_rows,
        (2, "x", one),
        (3, "x", one),
        (None, "x ", one),
        (4, "y", one),
        (4, "x", None),
    ]
    new = make_df(spark, schema, new).select("a", "b", "k")
    assert to_sorted_rows(compare_tables(old, new, ["k"], tmp_path)) == [
        (None, 1, 1, "values", "a,b"),
        (1, 1, 0, "only_old", None),
        (2, 0, 1, "only_new", None),
        (3, 1, 2, "repeats", None),
        (4, 2, 2, "values", ""),
    ]
    surplus_df = spark.read.parquet(str(tmp_path / "surplus"))
    assert to_sorted_rows(surplus_df.filter("k IN (0, 1, 3)")) == [
        (1, "x", one, "old", 1),
        (3, "x", one, "new", 1),
    ]
    with pytest.raises(TablesDiffer, match="5 keys"):
        compare_tables(old, new, ["k"], strict=True)
    with pytest.raises(
        SchemaMismatch, match="b is string in the old table, missing in the new"
    ):
        compare_tables(old, new.drop("b"), ["k"])
