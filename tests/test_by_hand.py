"""Tests for audits, dashboards and analyses, using small inputs and hand-computed results."""

import random
from datetime import date
from decimal import Decimal
from functools import partial

from parcelclock.catalog import QUERIES
from parcelclock.operators.dominance import count_dominated
from parcelclock.session import run_concurrently
from parcelclock.sources import DEFAULT_AS_OF, Lookback, open_tables
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import (
    PARTITION_DATE,
    WEEK_START,
    parse_time,
    make_wallet_credit,
    make_order_due_at_noon,
    make_df,
    make_task_log,
    make_order,
    make_shipment,
    june_time,
    task,
    write_tables,
)


def test_restatements_come_only_from_last_week_of_partitions(answer):
    late_time = "2024-06-01 10:00:00"
    this_week = date(2024, 6, 28)
    next_month = date(2024, 7, 9)
    tables = {
        "order_facts": [
            make_order_due_at_noon("1"),
            make_order_due_at_noon("2"),
            make_order_due_at_noon("3"),
            make_order_due_at_noon("4", dt=this_week),
        ],
        "shipments": [
            make_shipment(n, delivered_time=june_time("11:00")) for n in (1, 2, 3)
        ],
        "trip_tasks": [task(1, dt=this_week), task(2), task(3)],
        "task_logs": [
            make_task_log(
                n, "COMPLETED", late_time, dt=next_month if n == 2 else PARTITION_DATE
            )
            for n in (1, 2, 3)
        ],
    }
    new_order_row = (PARTITION_DATE, "absent", "unknown", 1)
    assert answer("report_restatements", **tables) == [
        new_order_row,
        (PARTITION_DATE, "adhered", "breached", 1),
    ]
    assert answer("report_restatements", Lookback(DEFAULT_AS_OF, 3), **tables) == [
        new_order_row
    ]


def test_cold_chain_exposure_counts_all_dispatched_or_delivered_shipments(answer):
    def make_timed_shipment(shipment_id, dispatched_at, delivered_at):
        return make_shipment(
            shipment_id,
            partner="P",
            first_mile_out_time_forward=dispatched_at,
            delivered_time=delivered_at,
        )

    ten_am = june_time("10:00")
    intervals = [
        (ten_am, june_time("11:00")),
        (ten_am, june_time("10:00", 2)),
        (ten_am, None),
        (ten_am, None),
        (ten_am, june_time("09:00")),
    ]
    intervals += [(None, ten_am), (None, None), (ten_am, ten_am)]
    assert answer(
        "cold_chain_exposure",
        order_facts=[
            make_order(str(n), refrigeration_flag=int(n < 7)) for n in range(8)
        ],
        shipments=[
            make_timed_shipment(n, *interval) for n, interval in enumerate(intervals)
        ]
        * 2,
        trip_tasks=[task(2)],
        task_logs=[make_task_log(2, "COMPLETED", "2024-06-01 05:00:00")],
    ) == [("P", WEEK_START, 6, 1, 1, 1, 3, 1, (60 + 1440 + 30) / 3, 1440.0)]


def test_null_profile_detects_any_empty_feed(spark, tmp_path):
    commitments = {"gratifications": [("PRIORITY_DELIVERY_BREACH", Decimal(25))]}
    feeds = {
        "shipments": [make_shipment(lbn="L")],
        "trip_tasks": [task()],
        "task_logs": [make_task_log(1, "COMPLETED", "2024-06-01 05:00:00")],
        "first_mile_logs": [{"lbn": "L", "created_on": "2024-06-01 04:00:00"}],
        "warehouse_orders": [{"external_order_id": 1, "total_amount": Decimal(9)}],
        "medicine_notes": [{"id": 1, "order_id": 1, "ucode": "U"}],
        "quantity_logs": [{"medicine_notes_id": 1}],
        "customer_orders": [{"order_id": 1, "tenant": "T"}],
        "child_orders": [{"id": 1, "external_id": "1", "commitments": commitments}],
        "wallet_transactions": [make_wallet_credit(1, " 1")],
        "partners": [{"partner_id": 1, "is_retailer_franchise_coco": 1}],
    }
    order = make_order_due_at_noon(
        "1", parent_order_id=1, external_order_id=1, partner_id=1
    )
    tables = dict(
        open_tables(spark, write_tables(tmp_path, order_facts=[order], **feeds))
    )
    sources = [tables, *(tables | {name: tables[name].limit(0)} for name in feeds)]

    def compute_null_profile(source):
        return to_sorted_rows(QUERIES["report_null_profile"](spark, source))

    baseline, *empty_feed_profiles = run_concurrently(
        spark, [partial(compute_null_profile, source) for source in sources]
    )
    assert (PARTITION_DATE, "fm_pickup", 1, 0, 0.0, 0.0, 0, 0.0, 0.0) in baseline
    assert (
        PARTITION_DATE,
        "fm_pickup",
        1,
        0,
        0.0,
        0.0,
        1,
        1.0,
        1.0,
    ) in empty_feed_profiles[3]
    assert all(profile != baseline for profile in empty_feed_profiles)


def test_unjudged_orders(answer):
    orders = [
        make_order_due_at_noon("1"),
        make_order_due_at_noon("2"),
        make_order_due_at_noon("3"),
        make_order_due_at_noon("4", min_cancelled_time=june_time("10:00")),
        make_order_due_at_noon("5"),
    ]
    orders += [make_order_due_at_noon("6", committed_expected_delivery_date=None)]
    orders += [
        make_order_due_at_noon(
            "7", committed_expected_delivery_date=parse_time("2024-07-01 09:00")
        )
    ]
    shipments = [
        make_shipment(n, delivered_time=june_time(f"{10 + n}:00")) for n in (1, 2, 3)
    ]
    rows = answer("unjudged_orders", order_facts=orders, shipments=shipments)
    assert rows == [(PARTITION_DATE, 1, 2, 1, 1, 1, 1, 1 / 3, 2 / 4)]


def test_cancellation_stages(answer):
    cancellation_times = {"1": "09:30", "2": "10:00", "3": "13:00", "4": "10:30"}
    assert answer(
        "cancellation_stages",
        order_facts=[
            make_order_due_at_noon(
                n, min_cancelled_time=june_time(time_of_day), external_order_id=1
            )
            for n, time_of_day in cancellation_times.items()
        ],
        warehouse_orders=[
            {"external_order_id": 1, "min_task_assigned_time": june_time("10:00")}
        ],
        shipments=[make_shipment(n, first_ofd_time=june_time("11:00")) for n in (3, 4)],
    ) == [
        (WEEK_START, "out_for_delivery", 1, 1, 0.25),
        (WEEK_START, "picking", 2, 0, 0.5),
        (WEEK_START, "placed", 1, 0, 0.25),
    ]


def test_adherence_cube_counts_distinct_orders_per_subtotal(answer):
    rows = answer(
        "adherence_cube",
        order_facts=[
            make_order_due_at_noon("1", delivery_type="EXPRESS"),
            make_order_due_at_noon("1"),
            make_order_due_at_noon("2", partner_id=7),
        ],
        shipments=[
            make_shipment(1, delivered_time=june_time("12:01")),
            make_shipment(1, delivered_time=june_time("11:00")),
        ],
        partners=[{"partner_id": 7, "is_retailer_inclinincpharmacy": 1}] * 2,
    )
    assert len(rows) == 16
    assert [row for row in rows if row[0] >= 5] == [
        (5, None, None, None, 2, 1, 1, 1.0),
        (5, None, "EXPRESS", None, 1, 1, 1, 1.0),
        (6, None, None, "InClinic Pharmacy", 1, 0, 0, None),
        (6, None, None, "Others", 1, 1, 1, 1.0),
        (7, None, None, None, 2, 1, 1, 1.0),
    ]


def test_open_orders_by_hour(answer):
    orders = [
        make_order_due_at_noon("1"),
        make_order_due_at_noon(
            "2",
            order_placed_at=june_time("09:00:01"),
            min_cancelled_time=june_time("11:00"),
        ),
    ]
    orders += [make_order("3", order_placed_at=june_time("22:30", 30))]
    rows = answer(
        "open_orders_by_hour",
        order_facts=[row | {"delivery_city_name": "A"} for row in orders],
        shipments=[make_shipment(1, delivered_time=june_time("13:00:01"))],
    )
    assert [row[1:] for row in rows] == [
        (june_time("09:00"), 1, 0),
        (june_time("10:00"), 2, 0),
        (june_time("11:00"), 1, 0),
        (june_time("12:00"), 1, 0),
        (june_time("13:00"), 1, 1),
        (june_time("23:00", 30), 1, 0),
    ]


def test_status_at_deadline(answer):
    deadline_utc = "2024-06-01 06:30:00"
    after_deadline_utc = "2024-06-01 06:30:00.1"
    assert answer(
        "status_at_deadline",
        order_facts=[
            make_order_due_at_noon("1"),
            make_order_due_at_noon("2"),
            make_order("3"),
        ],
        shipments=[make_shipment(1), make_shipment(2), make_shipment(3)],
        trip_tasks=[task(1), task(2), task(9, shipment_id=1)],
        task_logs=[
            make_task_log(1, "ARRIVED", deadline_utc),
            make_task_log(9, "STARTED", deadline_utc),
            *(
                make_task_log(task_id, "UNFINISHED", after_deadline_utc)
                for task_id in (1, 2)
            ),
        ],
    ) == [
        ("1", 1, june_time("12:00"), "STARTED", june_time("12:00")),
        ("2", 2, june_time("12:00"), None, None),
    ]


def test_stockout_spells(answer):
    availability_by_day = {1: [0, 0, 1], 4: [0], 5: [0, 1], 6: [2], 7: [0]}
    stock_checks = [
        {
            "medicine_notes_id": 1,
            "availability": availability,
            "logged_at": june_time(f"1{hour}:00", day),
        }
        for day, results in availability_by_day.items()
        for hour, availability in enumerate(results)
    ]
    assert answer(
        "stockout_spells",
        medicine_notes=[{"id": 1, "ucode": "U"}],
        quantity_logs=stock_checks * 2,
    ) == [
        ("U", date(2024, 6, 1), date(2024, 6, 4), 2, 3, False),
        ("U", date(2024, 6, 7), date(2024, 6, 7), 1, 1, True),
    ]


def test_delivery_attempts(answer):
    def make_attempt_log(task_id, status, hour):
        return make_task_log(task_id, status, f"2024-06-01 0{hour}:30:00")

    assert answer(
        "delivery_attempts",
        trip_tasks=[*(task(n, shipment_id=1) for n in (1, 2, 3, 4)), task(5)],
        task_logs=[
            *(make_attempt_log(3, status, 1) for status in ("UNFINISHED", "POSTPONED")),
            make_attempt_log(1, "CANCELLED", 2),
            make_attempt_log(2, "COMPLETED", 2),
            make_attempt_log(4, "STARTED", 0),
            make_attempt_log(5, "CANCELLED", 3),
        ],
    ) == [
        (1, 3, june_time("07:00"), "POSTPONED", 3),
        (5, 1, june_time("09:00"), "CANCELLED", None),
    ]


def test_one_row_per_order(answer):
    duplicate_order = make_order_due_at_noon(
        "1", reference_id="R9", committed_expected_delivery_date=june_time("00:10")
    )
    assert answer(
        "one_row_per_order",
        order_facts=[
            make_order_due_at_noon("1", external_order_id=1),
            duplicate_order,
            make_order("2"),
        ],
        shipments=[
            make_shipment(1),
            make_shipment(1, reference_id="R9"),
            make_shipment(9, delivered_time=june_time("15:00")),
        ],
        warehouse_orders=[
            {"external_order_id": 1, "total_amount": Decimal(n)} for n in (5, 8)
        ],
        wallet_transactions=[
            make_wallet_credit(1, " 1"),
            make_wallet_credit(2, " 1"),
            make_wallet_credit(3, " 2."),
        ],
    ) == [
        ("1", june_time("09:00"), june_time("23:59:59"), 2, june_time("15:00"), 8, 1),
        ("2", None, None, 0, None, None, 0),
    ]


def test_trip_summary_and_status_transitions(answer):
    tables = {
        "trip_tasks": [task(1, trip_id=5), task(2, trip_id=5, shipment_id=1)],
        "task_logs": [
            *(
                make_task_log(task_id, "STARTED", "2024-06-01 04:30:00")
                for task_id in (1, 1, 2)
            ),
            make_task_log(1, "COMPLETED", "2024-06-01 05:00:00"),
            make_task_log(2, "POSTPONED", "2024-06-01 06:30:00"),
        ],
    }
    assert answer("trip_summary", **tables) == [
        (5, 2, 1, 1, june_time("10:00"), june_time("12:00"), 0.5)
    ]
    assert answer("task_status_transitions", **tables) == [
        ("STARTED", "COMPLETED", 1, 1, 1800.0, 0.5),
        ("STARTED", "POSTPONED", 1, 1, 7200.0, 0.5),
    ]


def test_scorecard_funnel_and_cashback(answer):
    tables = {
        "order_facts": [
            make_order_due_at_noon("1"),
            make_order_due_at_noon("2"),
            make_order_due_at_noon("3"),
            make_order_due_at_noon("4", min_cancelled_time=june_time("10:00")),
        ],
        "shipments": [
            make_shipment(n, delivered_time=june_time("13:00" if n == 1 else "12:00"))
            for n in (1, 2, 3)
        ],
        "trip_tasks": [task(2)],
        "task_logs": [make_task_log(2, "COMPLETED", "2024-06-01 06:30:01")],
        "wallet_transactions": [
            make_wallet_credit(n, f" {order_id}", amount=Decimal(25))
            for n, order_id in enumerate("223")
        ],
    }
    assert answer("daily_city_scorecard", **tables) == [
        (PARTITION_DATE, None, 4, 1, 3, 2, 1 / 3)
    ]
    steps = [row[2:] for row in answer("fulfilment_funnel", **tables)]
    assert steps == [(4, None), (3, 0.75), *[(3, 1.0)] * 4]
    assert answer("cashback_reconciliation", **tables) == [
        ("1", 0, 0, "unpaid"),
        ("2", 2, 50, "paid_repeatedly"),
        ("3", 1, 25, "paid_without_breach"),
    ]


def test_breach_rate_change_decomposes_into_performance_and_mix(answer):
    deliveries = [
        ("A", 3, "11:00"),
        ("A", 16, "13:00"),
        ("A", 17, "13:00"),
        ("B", 30, "11:00"),
    ]
    rows = answer(
        "breach_change_drivers",
        order_facts=[
            make_order(
                str(n),
                delivery_city_name=city,
                order_placed_at=june_time("09:00", day),
                committed_expected_delivery_date=june_time("12:00", day),
            )
            for n, (city, day, _) in enumerate(deliveries)
        ],
        shipments=[
            make_shipment(n, delivered_time=june_time(time_of_day, day))
            for n, (_, day, time_of_day) in enumerate(deliveries)
        ],
    )
    assert rows[:3] == [
        ("delivery_city_name", "A", 2, 1, 1, 1, 0.5 * 0.75, -0.5 * 0.75),
        ("delivery_city_name", "B", 0, 0, 1, 0, 0.0, 0.0),
        ("delivery_type", None, 2, 1, 2, 1, 0.0, 0.0),
    ]


def test_picker_queue_overtakes(answer):
    task_times = [
        ("10:00", "13:00"),
        ("09:00", "10:00"),
        ("09:59", "10:01"),
        ("10:00", "10:30"),
    ]
    task_times += [
        ("10:00:00.000001", "11:00"),
        ("11:10", "11:10"),
        ("12:00", "13:00"),
        ("12:30", "12:00"),
    ]
    assert answer(
        "picker_queue_overtakes",
        order_facts=[
            make_order(
                str(n),
                external_order_id=n,
                partner_id=1,
                flash_priority_delivery_flag=int(n == 0),
            )
            for n in range(len(task_times))
        ],
        warehouse_orders=[
            {
                "external_order_id": n,
                "min_task_created_time": june_time(created),
                "min_task_assigned_time": june_time(assigned),
            }
            for n, (created, assigned) in enumerate(task_times)
        ],
    ) == [(1, 0, june_time("10:00"), june_time("13:00"), 1, 2)]


def test_count_dominated_matches_brute_force(spark):
    randint = random.Random(0).randint
    points = [
        (randint(0, 2), randint(-25, 25), randint(-25, 25), randint(0, 3))
        for _ in range(600)
    ]
    expected = [
        (
            key,
            x,
            y,
            weight,
            sum(w for k, a, b, w in points if k == key and a > x and b < y),
        )
        for key, x, y, weight in points
    ]
    points_df = make_df(spark, "k int, x bigint, y bigint, weight int", points)
    assert_same_rows(count_dominated(points_df, "k", slice_width=7), expected)
