"""Tests for join key and timestamp audits, using small inputs and hand-computed results."""

from datetime import date

from tests.support.tables import (
    PARTITION_DATE,
    make_order_due_at_noon,
    make_task_log,
    make_order,
    make_shipment,
    june_time,
    task,
)

END_OF_APRIL = date(2024, 4, 30)


def test_fanout_multiplies_match_counts_within_lookback(answer):
    join_keys = {"external_order_id": 1, "parent_order_id": 1, "partner_id": 1}
    warehouse_row = {"external_order_id": 1}
    assert answer(
        "report_fanout_audit",
        order_facts=[
            make_order("1", **join_keys),
            make_order("2"),
            make_order("2"),
            make_order("3"),
        ],
        shipments=[
            make_shipment(1),
            make_shipment(1),
            make_shipment(3),
            make_shipment(3, dt=END_OF_APRIL),
        ],
        warehouse_orders=[
            warehouse_row,
            warehouse_row,
            warehouse_row,
            warehouse_row | {"order_category": "B2B_CD"},
        ],
        customer_orders=[{"order_id": 1}],
        partners=[{"partner_id": 1}, {"partner_id": None}, {"partner_id": None}],
    ) == [("1", 1, 2, 3, 1, 1, 6), ("2", 2, 0, 0, 0, 0, 2)]


def test_join_coverage_distinguishes_unmatched_keys_from_null_keys(answer):
    orders = [
        make_order("1", external_order_id=1),
        make_order("2"),
        make_order("3"),
        make_order("4", reference_id=None),
    ]
    assert answer(
        "join_coverage_by_day",
        order_facts=[*orders, *orders, make_order("2", dt=END_OF_APRIL)],
        shipments=[
            make_shipment(1, lbn="L"),
            make_shipment(2, dt=END_OF_APRIL),
            make_shipment(9, reference_id=None),
        ],
        trip_tasks=[task(2), task(9)],
        first_mile_logs=[{"lbn": "L"}, {"lbn": None}],
        warehouse_orders=[{"external_order_id": 1}],
    ) == [(END_OF_APRIL, 1, 1, 1, 0, 0, 0), (PARTITION_DATE, 4, 2, 1, 1, 1, 1)]


def test_lookback_audit_compares_partition_date_stored_time_and_local_time(answer):
    logs = [
        make_task_log(1, "STARTED", "2024-04-30 18:29:59"),
        make_task_log(1, "STARTED", "2024-04-30 18:30:00", dt=END_OF_APRIL),
        make_task_log(1, "STARTED", "2024-05-01 00:00:00"),
        make_task_log(1, "STARTED", None),
    ]
    notes = [{"id": 1, "create_time": "2024-04-30 23:00:00"}]
    zero_counts = (0,) * 7
    assert answer("lookback_window_audit", task_logs=logs, medicine_notes=notes) == [
        ("first_mile_logs", *zero_counts),
        ("medicine_notes", 1, 0, 1, 0, 0, 1, 0),
        ("order_facts", *zero_counts),
        ("task_logs", 4, 1, 3, 1, 2, 1, 1),
        ("trip_tasks", *zero_counts),
    ]


def test_arrival_lag_is_measured_in_local_days(answer):
    times = [
        "2024-06-01 18:30:00",
        "2024-05-31 18:30:00",
        "2024-05-31 18:30:00",
        "2024-05-29 18:29:59",
        None,
    ]
    assert answer(
        "late_arrival_profile",
        task_logs=[make_task_log(1, "STARTED", time) for time in times],
        order_facts=[make_order_due_at_noon("1")],
    ) == [
        ("order_facts", 0, 1, 1.0),
        ("task_logs", -1, 1, 0.25),
        ("task_logs", 0, 2, 0.75),
        ("task_logs", 3, 1, 1.0),
    ]


def test_out_of_order_milestones_report_max_gap(answer):
    def make_warehouse_order(order_id, created, assigned):
        times = {
            "min_task_created_time": june_time(created),
            "min_task_assigned_time": june_time(assigned),
        }
        return {"external_order_id": order_id} | times

    warehouse_orders = [
        make_warehouse_order(1, "08:59", "08:57"),
        make_warehouse_order(1, "08:50", "08:50"),
        make_warehouse_order(2, "09:00", "09:00"),
    ]
    early_dispatch = {
        "first_mile_out_time_forward": june_time("09:59:59.5"),
        "first_ofd_time": june_time("11:00"),
    }
    assert answer(
        "milestone_order_violations",
        order_facts=[
            make_order_due_at_noon(
                "1", external_order_id=1, max_rfd_time=june_time("10:00")
            ),
            make_order_due_at_noon("2", external_order_id=2),
        ],
        warehouse_orders=warehouse_orders,
        shipments=[
            make_shipment(1, delivered_time=june_time("08:00"), **early_dispatch),
            make_shipment(2, **early_dispatch),
        ],
    ) == [
        ("1", "assigned_before_created", 120.0),
        ("1", "delivered_before_out", 10800.0),
        ("1", "delivered_before_placed", 3600.0),
        ("1", "dispatch_before_ready", 0.5),
        ("1", "task_before_placed", 600.0),
    ]


def test_delivery_time_comparison_has_one_minute_tolerance(answer):
    delivery_times = {1: "10:31:00.9", 2: "10:31:01", 3: "05:00", 5: "10:30"}
    logged_at = june_time("10:30")
    assert answer(
        "delivery_time_disagreement",
        shipments=[
            make_shipment(n, delivered_time=june_time(time_of_day))
            for n, time_of_day in delivery_times.items()
        ]
        + [make_shipment(6)],
        trip_tasks=[task(n) for n in range(1, 7)],
        task_logs=[
            make_task_log(n, "COMPLETED", f"2024-06-01 0{hour}:00:00")
            for n in range(1, 5)
            for hour in (7, 5)
        ],
    ) == [
        (2, logged_at, june_time("10:31:01"), 61, "differs"),
        (3, logged_at, june_time("05:00"), -19800, "clock_shift"),
        (4, logged_at, None, None, "log_only"),
        (5, None, logged_at, None, "model_only"),
    ]


def test_detects_missing_duplicate_and_incorrect_latest_task_flags(answer):
    def make_task_pair(shipment_id, first_flag, second_flag, **second_overrides):
        return [
            task(
                10 * shipment_id + 1,
                shipment_id=shipment_id,
                latest_task_flag=first_flag,
            ),
            task(
                10 * shipment_id + 2,
                shipment_id=shipment_id,
                latest_task_flag=second_flag,
                **second_overrides,
            ),
        ]

    tasks = (
        make_task_pair(1, 0, 1)
        + make_task_pair(2, 0, None)
        + make_task_pair(3, 1, 1)
        + make_task_pair(4, 0, 1, created_on=None)
    )
    assert answer("latest_task_flag_audit", trip_tasks=tasks * 2) == [
        (2, 2, 0, 22, "none_flagged"),
        (3, 2, 2, 32, "several_flagged"),
        (4, 2, 1, 41, "wrong_task"),
    ]


def test_order_system_overlap_compares_ids_as_strings(answer):
    assert answer(
        "order_system_overlap",
        order_facts=[
            make_order(order_id) for order_id in ("1", "1", "02", "3", "10", "x")
        ],
        customer_orders=[{"order_id": n, "is_priority_delivery": 0} for n in (1, 2)]
        + [{"order_id": 3}],
        child_orders=[
            {"id": n, "external_id": order_id}
            for n, order_id in enumerate(("1", "x", "X", None))
        ],
    ) == [
        (False, False, True, 1, "X"),
        (False, True, False, 1, "2"),
        (True, False, False, 3, "02"),
        (True, False, True, 1, "x"),
        (True, True, True, 1, "1"),
    ]
