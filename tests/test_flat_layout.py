"""Test the report on flat tables, where details are partitioned and can repeat independently."""

from datetime import date
from decimal import Decimal

import pytest

from parcelclock.jobs.nightly import run_report
from parcelclock.plans.audits.keys import lookup_key_audit
from parcelclock.plans.report import sections
from parcelclock.sources import DEFAULT_AS_OF, FLAT_SCHEMAS, FolderTables
from tests.support.compare import to_sorted_rows
from tests.support.tables import (
    parse_time,
    make_wallet_credit,
    make_order,
    make_shipment,
    task,
    write_tables,
)

STALE = {"dt": date(2024, 4, 30)}
FEE = {"child_order_id": 1, "charges_type": "EXPRESS_CHARGE"}
OFFER = {"child_order_id": 1, "gratificationdetail_type": "PRIORITY_DELIVERY_BREACH"}
NEW_SYSTEM_JIT = {"order_source": "PRODUCT_OMS", "is_jit": 1}

TABLES = {
    "order_facts": [
        make_order("7", parent_order_id=7),
        *(make_order(order_id, **NEW_SYSTEM_JIT) for order_id in "ABC"),
    ],
    "shipments": [make_shipment(7)],
    "task_flags": [task(7, trip_id=70, latest_task_flag=1)],
    "order_customers": [{"order_id": 7, "tenant": "north"}],
    "order_calls": [
        {"order_id": 7, "is_priority_delivery": 1, "is_cc_skip": True, "cc_tat": 1.0}
    ],
    "order_charges": [
        {
            "order_id": 7,
            "priority_delivery_charge": Decimal(19),
            "created_at": parse_time("2024-05-01"),
        },
        {
            "order_id": 7,
            "priority_delivery_charge": Decimal(5),
            "created_at": parse_time("2024-04-30"),
        },
    ],
    "order_cashbacks": [
        {"order_id": 7, "is_credited": 1, "priority_delivery_cashback": "10.5"}
    ],
    "child_orders": [
        {"id": 1, "external_id": "A", "link_id": 100},
        {"id": 2, "external_id": "B", "link_id": 200},
        {"id": 3, "external_id": "C", "link_id": 100, **STALE},
    ],
    "child_links": [
        {"link_id": 100, "oms_flag": "New_OMS", "is_draft_order": 1},
        {"link_id": 100, "oms_flag": "New_OMS", "is_teleconsult_order": 1},
        {"link_id": 200, "oms_flag": "Old_OMS", "is_draft_order": 1},
    ],
    "child_calls": [
        {"child_order_id": "A", "cc_tat_overall": 2.0, **STALE},
        {"child_order_id": "B", "cc_tat_overall": 3.0},
    ],
    "child_charges": [
        FEE | {"charges_applicablevalue": Decimal(29)},
        FEE | {"charges_applicablevalue": Decimal(39), **STALE},
        FEE | {"charges_applicablevalue": Decimal(49), "charges_type": "PACKAGING"},
    ],
    "child_gratifications": [OFFER | {"gratificationdetail_amount": Decimal("25.90")}],
    "wallet_transactions": [make_wallet_credit(1, " A")],
    "child_items": [
        {"child_order_id": 1, "item_id": 5, "fulfilability": "IN_STOCK"},
        {"child_order_id": 1, "item_id": 6, "fulfilability": "JIT"},
        {"child_order_id": 3, "item_id": 5, "fulfilability": "IN_STOCK"},
        {"child_order_id": 3, "item_id": 6, "fulfilability": "JIT", **STALE},
    ],
}


@pytest.fixture(scope="module")
def flat(spark, tmp_path_factory):
    source_dir = write_tables(tmp_path_factory.mktemp("flat"), FLAT_SCHEMAS, **TABLES)
    return FolderTables(spark, source_dir, schemas=FLAT_SCHEMAS)


def test_confirmation_calls(spark, flat):
    assert to_sorted_rows(sections.report_confirmation_flags(spark, flat)) == [
        ("7", 0, 1, 1.0),
        ("A", 0, 1, None),
        ("A", 1, 0, None),
        ("B", 0, 0, 3.0),
        ("C", 0, 0, None),
    ]


def test_fees(spark, flat):
    fees = to_sorted_rows(sections.report_priority_fees(spark, flat))
    assert fees == [("7", 19), ("A", 29), ("B", None), ("C", None)]


def test_cashback(spark, flat):
    cashback = to_sorted_rows(sections.report_cashback(spark, flat))
    assert cashback == [("7", 10, 1), ("A", 25, 1), ("B", 0, 0), ("C", 0, 0)]


def test_availability_uses_recent_items_regardless_of_child_order_date(spark, flat):
    flags = to_sorted_rows(
        sections.report_green_to_jit(spark, flat), "order_id", "green_to_jit_flag"
    )
    assert flags == [("7", 0), ("A", 0), ("B", 0), ("C", 1)]


def test_key_audit_reports_same_lookups_for_flat_layout(spark, flat):
    row_counts = dict(
        to_sorted_rows(
            lookup_key_audit(spark, flat, strict=True), "lookup", "row_count"
        )
    )
    assert (
        row_counts["customer_orders.order_id"]
        == row_counts["trip_tasks.shipment_id"]
        == 1
    )


def test_nightly_job(spark, flat, tmp_path):
    report_df = run_report(spark, flat, tmp_path, DEFAULT_AS_OF)
    unmatched_rows = [(order_id, None, None) for order_id in "AABC"]
    assert to_sorted_rows(report_df, "order_id", "trip_id", "tenant") == [
        ("7", 70, "north"),
        *unmatched_rows,
    ]
