"""Tests for the report's business rules, using a handwritten order for each rule."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from parcelclock.plans.report.full import priority_report
from parcelclock.plans.report.lookups import ReportSources
from parcelclock.sources import DEFAULT_WINDOW, open_tables
from tests.support.compare import to_sorted_rows
from tests.support.tables import (
    PARTITION_DATE,
    parse_time,
    make_wallet_credit,
    make_task_log,
    make_order,
    make_shipment,
    task,
    write_tables,
)

PLACED = parse_time("2024-06-01 09:00")
NOON = parse_time("2024-06-01 12:00")
EVENING = parse_time("2024-06-01 18:00")
BEFORE_THE_WINDOW = date(2024, 4, 30)
DUE_AT_NOON = {"order_placed_at": PLACED, "committed_expected_delivery_date": NOON}
NEW_SYSTEM = {"order_source": "PRODUCT_OMS"}
OFFER = {"gratifications": [("PRIORITY_DELIVERY_BREACH", Decimal("25.90"))]}
BILLED = {
    "min_ready_for_billing_time": PLACED,
    "min_store_invoice_generated_time": NOON,
}

TABLES = {
    "order_facts": [
        *(make_order(str(number), **DUE_AT_NOON) for number in (1, 2, 3, 4)),
        make_order("5", original_order_edd=NOON),
        make_order("6", order_placed_at=parse_time("2024-04-20 10:00")),
        make_order("7"),
        make_order("trade", order_category="B2B_CD"),
        make_order("shop", mercury_client="pe"),
        make_order("standard", flash_priority_delivery_flag=0),
        make_order("stale", dt=BEFORE_THE_WINDOW),
        *(make_order(number, is_jit=1) for number in ("10", "11", "12", "010")),
        make_order("13", is_jit=1, **NEW_SYSTEM),
        make_order("CO14-1", is_jit=1, **NEW_SYSTEM),
        *(make_order(number) for number in ("20", "CO21-1", "CO22-1", "23")),
        make_order("30", external_order_id=30, max_rfd_time=NOON),
        make_order("31", external_order_id=30),
        make_order("40", parent_order_id=40, partner_id=1),
    ],
    "shipments": [
        make_shipment(1, delivered_time=NOON, lbn="L1"),
        make_shipment(2, delivered_time=PLACED, lbn="L2"),
        make_shipment(3, latest_ofd_time=NOON, shipment_cancellation_time=NOON),
        make_shipment(5, delivered_time=EVENING),
        make_shipment(7, shipment_status="VERIFY"),
        make_shipment(8, reference_id="R7"),
    ],
    "trip_tasks": [task(2, trip_id=200, latest_task_flag=1), task(3, trip_id=300)],
    "task_logs": [
        make_task_log(2, "COMPLETED", "2024-06-01 20:00:00"),
        make_task_log(2, "COMPLETED", "2024-04-30 23:59:59"),
        make_task_log(3, "CANCELLED", "2024-05-01 00:00:00"),
    ],
    "first_mile_logs": [
        {"lbn": "L1", "created_on": "2024-06-01 04:00:00", "fm_aggregator_id": 1},
        {"lbn": "L1", "created_on": "2024-06-01 04:00:00", "fm_aggregator_id": 2},
        {"lbn": "L2", "created_on": None},
    ],
    "medicine_notes": [
        {"id": 10, "order_id": 10, "ucode": "U1"},
        {"id": 11, "order_id": 11, "ucode": "U1"},
        {"id": 12, "order_id": 12, "ucode": None},
        {"id": 13, "order_id": 13, "ucode": "U1"},
    ],
    "quantity_logs": [
        {"medicine_notes_id": note_id, "availability": availability}
        for note_id, availability in ((10, 0), (10, 1), (12, 0), (13, 1))
    ],
    "customer_orders": [
        {
            "order_id": 20,
            "cashbacks": [
                (1, "25.9", PARTITION_DATE),
                (1, "NA", PARTITION_DATE),
                (None, "9", PARTITION_DATE),
            ],
        },
        {"order_id": 23, "charges": [(Decimal(19), NOON)], "dt": BEFORE_THE_WINDOW},
        {"order_id": 40, "user_type_monthly": "Placed_but_not_fulfilled"},
    ],
    "child_orders": [
        {"id": 13, "external_id": "13", "order_items": [(1, "JIT", PARTITION_DATE)]},
        {
            "id": 14,
            "external_id": "CO14-1",
            "order_items": [(1, "IN_STOCK", PARTITION_DATE)],
        }
        | {"dt": BEFORE_THE_WINDOW},
        {"id": 21, "external_id": "CO21-1", "commitments": OFFER},
        {"id": 22, "external_id": "CO22-1", "commitments": OFFER},
        {"id": 23, "external_id": "23"},
    ],
    "wallet_transactions": [
        make_wallet_credit(1, " CO21-1"),
        make_wallet_credit(2, " CO21-1"),
        make_wallet_credit(3, " CO22-1 "),
    ],
    "warehouse_orders": [{"external_order_id": 30, **BILLED}],
    "partners": [
        {
            "partner_id": 1,
            "is_retailer_franchise_fofo": 1,
            "is_retailer_inclinincpharmacy": 1,
        }
    ],
}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("rules"), **TABLES)
    return ReportSources(open_tables(spark, folder), DEFAULT_WINDOW)


@pytest.fixture(scope="module")
def shown(sources):
    """Return a function that looks up selected report columns for an order, one tuple per row."""
    rows_by_order = defaultdict(list)
    for row in priority_report(sources).collect():
        rows_by_order[row.order_id].append(row)
    return lambda order_id, *columns: to_sorted_rows(
        [row[c] for c in columns] for row in rows_by_order[order_id]
    )


def test_report_has_72_columns_with_partition_column_last(sources):
    columns = priority_report(sources).columns
    assert len(set(columns)) == 72 and (columns[0], columns[-1]) == ("order_id", "dt")


@pytest.mark.parametrize("order_id", ["trade", "shop", "standard", "stale"])
def test_report_includes_only_recent_consumer_priority_orders(shown, order_id):
    assert shown(order_id, "dt") == []


def test_dt_is_order_date_not_source_partition_date(shown):
    assert shown("6", "dt", "order_placed_hour") == [(date(2024, 4, 20), 10)]


def test_delivery_at_deadline_is_on_time(shown):
    columns = ("edt_adherence_flag", "breached_flag", "tat_placed_delivered")
    assert shown("1", *columns) == [(1, 0, 180.0)]


def test_recent_task_log_takes_precedence_over_shipment_delivery_time(shown):
    columns = (
        "breached_flag",
        "tat_placed_delivered",
        "tat_placed_delivered_working_hrs",
    )
    assert shown("2", "delivered_time", *columns) == [(PLACED, 1, 990.0, 390.0)]


def test_cancelled_attempt_is_recorded_without_adherence_or_breach(shown):
    columns = ("edt_adherence_flag", "breached_flag", "cancelled_after_ofd_flag")
    assert shown("3", *columns) == [(0, 0, 1)]
    assert shown("3", "last_mile_first_attempt_time") == [
        (parse_time("2024-05-01 05:30"),)
    ]


def test_order_without_shipment_is_retained(shown):
    columns = (
        "delivered_order_id",
        "lbn",
        "trip_id",
        "tat_placed_delivered",
        "fm_pickup",
    )
    assert shown("4", *columns) == [(None, None, None, None, 0)]


def test_deadline_falls_back_to_original_estimate_only_when_enabled(shown, sources):
    columns = ("end_edd_time", "edt_adherence_flag")
    assert shown("5", *columns) == [(None, 0)]
    fallback_df = priority_report(sources, estimate_as_fallback=True).filter(
        "order_id = '5'"
    )
    assert to_sorted_rows(fallback_df, *columns) == [
        (parse_time("2024-06-01 23:59:59"), 1)
    ]


def test_order_with_two_shipments_produces_two_rows(shown):
    assert shown("7", "wrong_pincode_flag") == [(0,), (1,)]


def test_trip_id_requires_latest_task_flag(shown):
    assert shown("2", "trip_id") + shown("3", "trip_id") == [(200,), (None,)]


def test_pickup_scans_do_not_duplicate_rows_and_require_timestamp(shown):
    assert shown("1", "fm_pickup") + shown("2", "fm_pickup") == [(1,), (0,)]


@pytest.mark.parametrize(
    ("order_id", "expected"),
    [
        pytest.param("10", (1, 1, 1), id="found in stock once"),
        pytest.param("11", (None, None, 0), id="never checked"),
        pytest.param("12", (0, 0, 1), id="no product codes"),
        pytest.param("010", (None, None, 0), id="a leading zero is another order"),
        pytest.param("13", (1, 1, 0), id="the new system goes by its own items"),
        pytest.param("CO14-1", (None, None, 1), id="an old child with recent items"),
    ],
)
def test_green_to_jit(shown, order_id, expected):
    assert shown(order_id, "total_ucodes", "green_ucodes", "green_to_jit_flag") == [
        expected
    ]


@pytest.mark.parametrize(
    ("order_id", "expected"),
    [
        pytest.param("20", [(None, 1), (0, 0), (25, 1)], id="old records"),
        pytest.param("CO21-1", [(25, 1), (25, 1)], id="credited twice"),
        pytest.param("CO22-1", [(0, 0)], id="a credit whose text ends in a space"),
    ],
)
def test_cashback(shown, order_id, expected):
    assert (
        shown(order_id, "priority_delivery_cashback", "cashback_credited_flag")
        == expected
    )


def test_migrated_order_has_one_fee_row_per_system(shown):
    assert shown("23", "priority_fee_collected") == [(None,), (Decimal(19),)]


def test_reissued_invoice_falls_back_to_ready_for_billing_time(shown):
    assert shown("30", "wh_billing_time") + shown("31", "wh_billing_time") == [
        (PLACED,),
        (NOON,),
    ]


def test_unknown_segments_get_default_labels(shown):
    columns = ("new_old_user_flag", "retailer_type")
    assert shown("40", *columns) == [("New User", "Franchise Retailer")]
    assert shown("4", *columns) == [("Old User", "Others")]
