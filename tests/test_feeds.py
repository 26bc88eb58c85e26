"""Test the report's feeds and variants on small inputs against hand-calculated results."""

from datetime import date
from decimal import Decimal

from tests.support.tables import (
    PARTITION_DATE,
    make_wallet_credit,
    make_order_due_at_noon,
    make_order,
    make_shipment,
    june_time,
)

END_OF_APRIL = date(2024, 4, 30)
FEE = ("EXPRESS_CHARGE", Decimal(30))
OFFER = ("PRIORITY_DELIVERY_BREACH", Decimal(25))


def test_latest_first_mile_log_uses_latest_parseable_timestamp(answer):
    def make_scan(label, aggregator_id, created_on, **columns):
        return {
            "lbn": label,
            "fm_aggregator_id": aggregator_id,
            "created_on": created_on,
        } | columns

    scans = [
        make_scan("L", 1, "2024-06-01 04:00:00"),
        make_scan("L", 2, "2024-06-01 05:00:00"),
        make_scan("L", 3, "NULL"),
    ]
    scans += [
        make_scan("L", 4, "2024-06-01 06:00:00", dt=END_OF_APRIL),
        make_scan(None, 5, None),
    ]
    assert answer("latest_first_mile_log", first_mile_logs=scans) == [
        (None, 5, None),
        ("L", 2, june_time("10:30")),
    ]


def test_child_order_availability_uses_only_recent_items(answer):
    item_lists = [
        [
            (1, "JIT", PARTITION_DATE),
            (1, "IN_STOCK", PARTITION_DATE),
            (2, "JIT", END_OF_APRIL),
        ],
        [(1, "IN_STOCK", END_OF_APRIL), (1, "JIT", PARTITION_DATE), None],
        [(None, "JIT", PARTITION_DATE)],
        [(1, "IN_STOCK", END_OF_APRIL)],
    ]
    child_orders = [
        {"id": n, "external_id": "C", "order_items": items}
        for n, items in enumerate(item_lists)
    ]
    assert answer("child_order_availability", child_orders=child_orders) == [
        (0, "C", 1, 1, 1),
        (1, "C", 1, 0, 0),
        (2, "C", 0, 0, 1),
        (3, "C", None, None, 0),
    ]


def test_flatten_commitments_drops_nulls_and_preserves_positions(answer):
    commitments = {"charges": [FEE, None, FEE], "gratifications": [(None, None)]}
    child_orders = [
        {"id": 1, "external_id": "C", "commitments": commitments},
        {"id": 2},
    ]
    assert answer("flatten_child_commitments", child_orders=child_orders) == [
        (1, "charge", 0, "C", *FEE, PARTITION_DATE),
        (1, "charge", 2, "C", *FEE, PARTITION_DATE),
        (1, "gratification", 0, "C", None, None, PARTITION_DATE),
    ]


def test_ledger_entry_date_uses_source_system_rule(answer):
    old_system_entries = {
        "charges": [(Decimal(10), june_time("23:00", 2))],
        "cashbacks": [(0, "-2.999", END_OF_APRIL), (1, "NA", PARTITION_DATE)],
    }
    new_system_entries = {
        "charges": [FEE, ("PACKAGING", Decimal(9))],
        "gratifications": [OFFER],
    }
    assert answer(
        "unified_order_ledger",
        customer_orders=[{"order_id": 7} | old_system_entries],
        child_orders=[{"id": 1, "external_id": "C", "commitments": new_system_entries}],
    ) == [
        ("new", "C", "cashback", 25, PARTITION_DATE),
        ("new", "C", "fee", 30, PARTITION_DATE),
        ("old", "7", "cashback", None, PARTITION_DATE),
        ("old", "7", "cashback", Decimal("-2.99"), END_OF_APRIL),
        ("old", "7", "fee", 10, date(2024, 6, 2)),
    ]


def test_wallet_credit_order_id_is_text_after_last_space(answer):
    credits = [
        make_wallet_credit(1, " C"),
        make_wallet_credit(2, " C."),
        make_wallet_credit(3, " C "),
        make_wallet_credit(4, " C", is_credit=0),
    ]
    assert answer(
        "wallet_credit_order_ids",
        wallet_transactions=[*credits, make_wallet_credit(5, " C", dt=END_OF_APRIL)],
        child_orders=[
            {"id": n, "external_id": "C", "dt": END_OF_APRIL} for n in (1, 2)
        ],
    ) == [(1, None, "C", None, 1), (2, None, "C.", None, 0), (3, None, "", None, 0)]


def test_missing_promise_falls_back_to_original_estimate(answer):
    estimate = {"original_order_edd": june_time("10:00")}
    assert answer(
        "promise_deadline_fallback",
        order_facts=[
            make_order_due_at_noon("1", **estimate),
            make_order("2", **estimate),
            make_order("3"),
            make_order_due_at_noon("4"),
        ],
        shipments=[
            make_shipment(n, delivered_time=june_time("12:00:00.5")) for n in (1, 2, 3)
        ],
    ) == [
        ("1", 1, june_time("12:00"), "committed", "breached"),
        ("2", 2, june_time("23:59:59"), "original", "adhered"),
        ("3", 3, None, "none", "unknown"),
        ("4", None, june_time("12:00"), "committed", "unknown"),
    ]


def test_working_minutes_exclude_all_nights(answer):
    delivery_times = [
        june_time("09:00:00.5"),
        june_time("23:00"),
        june_time("09:00", 2),
        june_time("09:00", 3),
    ]
    assert answer(
        "working_minutes_all_nights",
        order_facts=[make_order_due_at_noon("1")],
        shipments=[
            make_shipment(n, reference_id="R1", delivered_time=time)
            for n, time in enumerate(delivery_times)
        ],
    ) == [("1", 1, 840, 840, 780), ("1", 2, 1440, 840, 840), ("1", 3, 2880, 2280, 1680)]
