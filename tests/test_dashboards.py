"""Test dashboards and analyses on small inputs against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.tables import (
    PARTITION_DATE,
    WEEK_START,
    make_wallet_credit,
    make_order_due_at_noon,
    make_order,
    make_shipment,
    june_time,
)

LATE = june_time("12:00:01")
ON_TIME = june_time("12:00")


def deliveries(*times) -> list[dict]:
    return [
        make_shipment(shipment_id, delivered_time=time)
        for shipment_id, time in enumerate(times)
    ]


def make_medicine_note(note_id: int, order_id: int, product_code: str) -> dict:
    return {"id": note_id, "order_id": order_id, "ucode": product_code}


def make_quantity_log(
    note_id: int, availability: int, time_of_day: str | None = None
) -> dict:
    return {
        "medicine_notes_id": note_id,
        "availability": availability,
        "logged_at": time_of_day and june_time(time_of_day),
    }


def make_child_order(child_order_id: int, *items: tuple[int, str]) -> dict:
    return {
        "id": child_order_id,
        "external_id": str(child_order_id),
        "order_items": [(*item, PARTITION_DATE) for item in items],
    }


def test_hour_profile_covers_every_hour_of_week(answer):
    monday_night_order = make_order_due_at_noon(
        "3", order_placed_at=june_time("23:59", 3)
    )
    profile = answer(
        "placement_hour_profile",
        order_facts=[
            make_order_due_at_noon("0"),
            make_order_due_at_noon("1"),
            make_order_due_at_noon("2"),
            monday_night_order,
            make_order_due_at_noon("4", order_placed_at=None),
        ],
        shipments=deliveries(LATE, ON_TIME) * 2,
    )
    assert len({row[:2] for row in profile}) == len(profile) == 168
    assert [row for row in profile if row[2:] != (0, 0, 0, None, 0)] == [
        (1, 23, 1, 0, 0, None, 0.25),
        (6, 9, 3, 2, 1, 0.5, 0.75),
    ]


def test_adherence_trend_uses_calendar_day_window(answer):
    city = {"delivery_city_name": "A"}
    trend = answer(
        "rolling_adherence_trend",
        order_facts=[
            make_order_due_at_noon("0", **city),
            make_order_due_at_noon("1", **city, order_placed_at=june_time("09:00", 7)),
        ],
        shipments=deliveries(LATE, ON_TIME),
    )
    june_metrics = {row[1].day: row[2:] for row in trend if row[1].month == 6}
    assert len(trend) == 61
    assert [june_metrics[day] for day in (1, 7, 8, 14, 15, 21)] == [
        (1, 1, 1.0, None),
        (1, 0, 0.5, None),
        (0, 0, 0.0, 1.0),
        (0, 0, None, 0.5),
        (0, 0, None, 0.0),
        (0, 0, None, None),
    ]


def test_pincode_share_denominator_includes_unlisted_pincodes(answer):
    pincodes = ["07", "07", "01", "02", "03", "04", "05", "06", "01", "00"]
    assert answer(
        "worst_pincodes_per_city",
        order_facts=[
            make_order_due_at_noon(str(n), delivery_city_name="A", delivery_pincode=p)
            for n, p in enumerate(pincodes)
        ],
        shipments=deliveries(*[LATE] * 8, ON_TIME, ON_TIME),
    ) == [
        ("A", 1, "07", 2, 2, 0.25),
        *(("A", rank, f"0{rank}", 1, 1, 0.125) for rank in range(2, 6)),
    ]


def test_courier_scorecard_excludes_negative_durations_from_mean(answer):
    out_for_delivery = {
        "partner": "P",
        "first_ofd_time": june_time("10:00"),
        "latest_ofd_time": june_time("10:00"),
    }
    shipments = [
        make_shipment(
            1,
            **out_for_delivery | {"latest_ofd_time": june_time("11:00")},
            delivered_time=june_time("11:30"),
        ),
        make_shipment(
            2,
            **out_for_delivery,
            delivered_time=june_time("10:30:00.9"),
            is_cust_logistics_delay=1,
        ),
        make_shipment(
            3, **out_for_delivery, delivered_time=june_time("09:00"), rerouted_flag=1
        ),
        make_shipment(
            4,
            **out_for_delivery,
            shipment_cancellation_time=june_time("10:00"),
            shipment_status="VERIFY",
        ),
        make_shipment(5, partner="P", dt=date(2024, 5, 31)),
    ]
    assert answer("courier_scorecard", shipments=shipments + shipments[:1]) == [
        ("P", date(2024, 5, 1), 1, 0, 0, 0, 0, 0, None),
        ("P", PARTITION_DATE, 4, 3, 1, 1, 2, 1, 60.0),
    ]


def test_stage_percentiles_interpolate_between_distinct_rows(answer):
    warehouse_orders = [
        {
            "external_order_id": 1,
            "min_task_created_time": june_time("09:00"),
            "min_task_assigned_time": june_time(time_of_day),
        }
        for time_of_day in ("08:59", "09:00", "09:10", "09:10", "09:50")
    ]
    orders = [
        make_order(order_id, external_order_id=1, partner_id=7) for order_id in "12"
    ]
    [row] = answer(
        "warehouse_stage_percentiles",
        order_facts=orders,
        warehouse_orders=warehouse_orders,
    )
    assert row == pytest.approx((7, "picker_wait", 3, 20, 10, 42, 49.2))


def test_segment_summary_counts_warehouse_order_once_at_max_amount(answer):
    join_keys = {"parent_order_id": 1, "external_order_id": 1}
    customer_order = {
        "order_id": 1,
        "tenant": "T",
        "user_type_monthly": "Placed_but_not_fulfilled",
        "loyalty_order": 1,
    }
    segments = answer(
        "customer_segment_summary",
        order_facts=[
            make_order("1", **join_keys),
            make_order("2", **join_keys, min_cancelled_time=june_time("10:00")),
            make_order("3"),
        ],
        customer_orders=[customer_order, customer_order],
        warehouse_orders=[
            {"external_order_id": 1, "total_amount": Decimal(n)} for n in (40, 90)
        ],
    )
    assert set(segments) == {
        ("T", "New User", 1, 2, 1, 90),
        (None, "Old User", None, 1, 0, 0),
    }


def test_margin_uses_max_fee_and_total_credits_per_order(answer):
    commitments = {
        "charges": [("EXPRESS_CHARGE", Decimal(30)), ("PACKAGING", Decimal(99))]
    }
    charges = [(Decimal(10), None), (Decimal(5), None)]
    assert answer(
        "priority_fee_margin",
        order_facts=[
            make_order_due_at_noon("1"),
            *(
                make_order_due_at_noon(order_id, order_placed_at=june_time("09:00", 3))
                for order_id in "12"
            ),
        ],
        customer_orders=[{"order_id": n, "charges": charges} for n in (1, 2)],
        child_orders=[{"id": 1, "external_id": "1", "commitments": commitments}],
        wallet_transactions=[
            make_wallet_credit(n, " 2", amount=Decimal(25)) for n in (1, 2)
        ],
    ) == [(WEEK_START, 1, 30, 0, 30, 30), (date(2024, 6, 3), 1, 10, 50, -40, -10)]


def test_breach_is_attributed_to_first_stage_ending_after_deadline(answer):
    delivered_late = {"delivered_time": june_time("13:00")}
    out_for_delivery_late = delivered_late | {"first_ofd_time": LATE}
    stages = [
        "placement",
        "picker_wait",
        "packing",
        "first_mile",
        "mid_mile",
        "last_mile",
    ]
    assert answer(
        "breach_stage_attribution",
        order_facts=[
            make_order_due_at_noon("0", order_placed_at=LATE, external_order_id=1),
            make_order_due_at_noon("1", external_order_id=1, max_rfd_time=LATE),
            make_order_due_at_noon("2", max_rfd_time=LATE),
            *(
                make_order_due_at_noon(order_id, max_rfd_time=ON_TIME)
                for order_id in "345"
            ),
            make_order_due_at_noon(
                "6", committed_expected_delivery_date=june_time("00:30")
            ),
        ],
        warehouse_orders=[{"external_order_id": 1, "min_task_assigned_time": LATE}],
        shipments=[
            *(
                make_shipment(
                    n, first_mile_out_time_forward=LATE, **out_for_delivery_late
                )
                for n in range(4)
            ),
            make_shipment(4, **out_for_delivery_late),
            *(make_shipment(n, **delivered_late) for n in (5, 5, 6)),
        ],
    ) == [(str(n), n, ON_TIME, stage, 3600) for n, stage in enumerate(stages)]


def test_orders_are_linked_transitively_but_not_across_columns(answer):
    orders = [
        make_order("9", parent_order_id=1),
        make_order("8", parent_order_id=1, external_order_id=2),
        make_order("7", external_order_id=2, reference_id=""),
        make_order("10", reference_id=""),
        make_order("5", parent_order_id=2, reference_id=None),
        make_order("6", external_order_id=1, reference_id=None),
    ]
    assert answer("linked_order_groups", order_facts=orders * 2) == [
        ("10", "10", 4),
        ("5", "5", 1),
        ("6", "6", 1),
        *((order_id, "10", 4) for order_id in "789"),
    ]


def test_availability_uses_latest_log_as_of_billing(answer):
    quantity_logs = [
        *(make_quantity_log(1, 1, "09:00"), make_quantity_log(1, 0, "09:30")),
        *(
            make_quantity_log(2, 0, "10:00"),
            make_quantity_log(2, 1, "10:00"),
            make_quantity_log(2, 0, "10:01"),
        ),
        *(
            make_quantity_log(3, 1, "10:01"),
            make_quantity_log(4, 1),
            make_quantity_log(5, 0, "09:00"),
        ),
    ]
    warehouse_orders = [
        {"external_order_id": 1, "min_ready_for_billing_time": june_time(time_of_day)}
        for time_of_day in ("11:00", "10:00")
    ]
    assert answer(
        "availability_at_billing",
        order_facts=[make_order("1", external_order_id=1)],
        warehouse_orders=warehouse_orders,
        medicine_notes=[make_medicine_note(n, 1, f"U{n}") for n in range(1, 7)],
        quantity_logs=quantity_logs,
    ) == [(1, june_time("10:00"), 5, 4, 1)]


def test_green_classification_uses_source_system_rule(answer):
    new_system = {"order_source": "PRODUCT_OMS"}
    assert answer(
        "green_to_jit_by_partner",
        order_facts=[
            make_order("1", partner_id=1, is_jit=1),
            make_order("2", partner_id=1, **new_system),
            make_order("3", partner_id=2, is_jit=1, **new_system),
            make_order("4", partner_id=2, is_jit=1),
        ],
        medicine_notes=[
            make_medicine_note(1, 1, "A"),
            make_medicine_note(2, 1, "B"),
            make_medicine_note(3, 3, "A"),
        ],
        quantity_logs=[
            make_quantity_log(1, 0),
            make_quantity_log(1, 1),
            make_quantity_log(3, 1),
        ],
        child_orders=[
            make_child_order(2, (5, "JIT"), (5, "IN_STOCK")),
            make_child_order(3, (5, "JIT")),
            make_child_order(4, (5, "IN_STOCK")),
        ],
    ) == [(1, 2, 2, 1, 0.5), (2, 2, 0, 0, None)]


def test_product_is_sole_cause_only_if_no_other_product_is_unavailable(answer):
    assert answer(
        "top_unavailable_products",
        medicine_notes=[
            make_medicine_note(1, 1, "A"),
            make_medicine_note(2, 1, "B"),
            make_medicine_note(3, 2, "A"),
            make_medicine_note(4, 2, "B"),
            make_medicine_note(5, 2, "C"),
        ],
        quantity_logs=[
            make_quantity_log(1, 0),
            make_quantity_log(2, 0),
            make_quantity_log(3, 0),
            make_quantity_log(3, 1),
            make_quantity_log(4, 0),
        ],
        child_orders=[
            make_child_order(1, (9, "JIT"), (10, "JIT")),
            make_child_order(2, (9, "JIT"), (9, "IN_STOCK")),
        ],
    ) == [
        ("new", 1, "10", 1, 1, 0),
        ("new", 2, "9", 2, 1, 0),
        ("old", 1, "B", 2, 2, 1),
        ("old", 2, "A", 2, 1, 0),
    ]
