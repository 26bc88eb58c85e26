"""Declared schemas of the input tables.

``dt`` is the row's local ingestion date. Timestamps are local wall-clock times;
``created_on`` is a UTC timestamp string and ``create_time`` is a local timestamp string.
"""

from functools import cache

from pyspark.sql.types import StructType

SCHEMAS = {
    "order_facts": """
        order_id string, parent_order_id bigint, external_order_id bigint, reference_id string,
        partner_id bigint, mercury_client string, order_source string, order_category string,
        order_status string, delivery_type string, thea_city_name string,
        supplier_city_name string, delivery_city_name string, delivery_pincode string,
        flash_asset_name string, speinter_name string, order_placed_date date,
        order_placed_at timestamp_ntz, committed_expected_delivery_date timestamp_ntz,
        original_order_edd timestamp_ntz, max_rfd_time timestamp_ntz,
        min_cancelled_time timestamp_ntz, flash_priority_delivery_flag int, is_jit int,
        sidelined_flag int, marketplace_flag int, refrigeration_flag int, rerouted_flag int,
        is_partially_delivered int, dt date
    """,
    "shipments": """
        shipment_id bigint, reference_id string, lbn string, partner string, partner_name string,
        shipment_status string, rerouted_flag int, is_cust_logistics_delay int,
        committed_expected_delivery_date timestamp_ntz, first_mile_out_time_forward timestamp_ntz,
        mid_mile_out_time_forward timestamp_ntz, first_ofd_time timestamp_ntz,
        latest_ofd_time timestamp_ntz, delivered_time timestamp_ntz,
        shipment_cancellation_time timestamp_ntz, dt date
    """,
    "trip_tasks": """
        task_id bigint, shipment_id bigint, trip_id bigint, latest_task_flag int,
        created_on string, dt date
    """,
    "task_logs": """
        task_id bigint, shipment_id bigint, status string, created_on string, remarks string,
        dt date
    """,
    "first_mile_logs": "lbn string, fm_aggregator_id bigint, created_on string, dt date",
    "warehouse_orders": """
        external_order_id bigint, order_category string, min_task_created_time timestamp_ntz,
        min_task_assigned_time timestamp_ntz, min_ready_for_billing_time timestamp_ntz,
        min_store_invoice_generated_time timestamp_ntz,
        min_customer_invoice_generated_time timestamp_ntz, max_rfd_time timestamp_ntz,
        delivery_charge decimal(10,2), total_amount decimal(10,2), dt date
    """,
    "medicine_notes": "id bigint, order_id bigint, ucode string, create_time string, dt date",
    "quantity_logs": "medicine_notes_id bigint, availability int, logged_at timestamp_ntz, dt date",
    "customer_orders": """
        order_id bigint, tenant string, user_type_monthly string, loyalty_order int,
        chronic_flag int, is_priority_delivery int, is_cc_skip boolean, is_doctor_program boolean,
        cc_tat double,
        charges array<struct<priority_delivery_charge: decimal(10,2), created_at: timestamp_ntz>>,
        cashbacks array<struct<is_credited: int, priority_delivery_cashback: string, dt: date>>,
        dt date
    """,
    "child_orders": """
        id bigint, external_id string, oms_flag string, is_draft_order int,
        is_teleconsult_order int, cc_tat_overall double,
        commitments struct<
            charges: array<struct<charges_type: string, charges_applicablevalue: decimal(10,2)>>,
            gratifications: array<struct<
                gratificationdetail_type: string, gratificationdetail_amount: decimal(10,2)>>>,
        order_items array<struct<item_id: bigint, fulfilability: string, dt: date>>,
        dt date
    """,
    "wallet_transactions": """
        id bigint, vendor_order_id bigint, reason int, is_credit int, amount decimal(10,2),
        reason_info string, dt date
    """,
    "partners": """
        partner_id bigint, is_retailer_franchise_fofo int, is_retailer_franchise_coco int,
        is_retailer_inclinincpharmacy int
    """,
}

# The flat layout is an alternative input for the report, with a separate table per order detail.
# ``child_calls`` references a child order by its external ID; the other child tables use its ID.
FLAT_SCHEMAS = {
    name: schema for name, schema in SCHEMAS.items() if name != "customer_orders"
} | {
    "trip_tasks": "task_id bigint, shipment_id bigint, created_on string",
    "task_flags": """
        task_id bigint, shipment_id bigint, trip_id bigint, latest_task_flag int, dt date
    """,
    "task_logs": "task_id bigint, status string, created_on string, dt date",
    "quantity_logs": "medicine_notes_id bigint, availability int, dt date",
    "wallet_transactions": "reason int, is_credit int, reason_info string, dt date",
    "order_customers": """
        order_id bigint, tenant string, user_type_monthly string, loyalty_order int,
        chronic_flag int, dt date
    """,
    "order_calls": """
        order_id bigint, is_priority_delivery int, is_cc_skip boolean, is_doctor_program boolean,
        cc_tat double, dt date
    """,
    "order_charges": """
        order_id bigint, priority_delivery_charge decimal(10,2), created_at timestamp_ntz
    """,
    "order_cashbacks": """
        order_id bigint, is_credited int, priority_delivery_cashback string, dt date
    """,
    "child_orders": "id bigint, external_id string, link_id bigint, dt date",
    "child_links": """
        link_id bigint, oms_flag string, is_draft_order int, is_teleconsult_order int, dt date
    """,
    "child_calls": "child_order_id string, cc_tat_overall double, dt date",
    "child_charges": """
        child_order_id bigint, charges_type string, charges_applicablevalue decimal(10,2), dt date
    """,
    "child_gratifications": """
        child_order_id bigint, gratificationdetail_type string,
        gratificationdetail_amount decimal(10,2), dt date
    """,
    "child_items": "child_order_id bigint, item_id bigint, fulfilability string, dt date",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


@cache
def parse_schema(declared: str) -> StructType:
    """Parse a DDL schema string into a ``StructType``."""
    return StructType.fromDDL(declared)


def require_columns(
    actual_schema: StructType, declared: str, label: str, check_types: bool = True
) -> None:
    """Raise ``SchemaMismatch`` listing any missing or mistyped columns. Extra columns are allowed.

    Without this check, Spark silently reads a column that is missing from the files as null.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in parse_schema(declared):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif check_types and actual.lower() != expected:
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(f"{label}: {'; '.join(errors)}")
