"""Report column expressions by section, evaluated on orders joined to their lookups."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, hour, isnotnull, when

from parcelclock.entities.orders import is_new_system
from parcelclock.entities.segments import (
    is_franchise,
    is_in_clinic,
    retailer_label,
    user_age_label,
)
from parcelclock.entities.shipments import (
    is_cancelled_after_out_for_delivery,
    reported_delivery_time,
)
from parcelclock.entities.stock import all_available
from parcelclock.functions import ColumnOrName, to_column
from parcelclock.functions.flags import flag, matched_flag, zero_if_null
from parcelclock.functions.promises import (
    adherence_flag,
    breach_flag,
    end_of_day_deadline,
)
from parcelclock.functions.times import (
    day_of,
    minutes_between,
    minutes_excluding_one_night,
)

Columns = dict[str, ColumnOrName]


def to_select_list(columns: Columns) -> list[ColumnOrName]:
    """Convert a name-to-expression mapping to a select list, aliasing where needed."""
    return [
        name if isinstance(expr, str) and expr == name else to_column(expr).alias(name)
        for name, expr in columns.items()
    ]


def _passthrough_columns(*names: str) -> Columns:
    return {name: name for name in names}


def _is_jit() -> Column:
    return col("is_jit") == 1


def order_columns() -> Columns:
    """Return order identifiers, locations, timestamps and flags. ``dt`` is the placement date."""
    return {
        **_passthrough_columns("order_id"),
        "wh_order_id": "external_order_id",
        **_passthrough_columns("mercury_client", "order_status"),
        "supplier_city_name": coalesce("thea_city_name", "supplier_city_name"),
        **_passthrough_columns("delivery_city_name"),
        "asset_name": "flash_asset_name",
        "destination_pincode": "delivery_pincode",
        "sprinter_name": "speinter_name",
        **_passthrough_columns("order_placed_date"),
        "order_placed_time": "order_placed_at",
        "order_placed_hour": hour("order_placed_at"),
        "cancellation_time": "min_cancelled_time",
        "jit_flag": flag(_is_jit()),
        **_passthrough_columns("sidelined_flag", "marketplace_flag"),
        "rfd_time": "max_rfd_time",
        "refrigerated_flag": "refrigeration_flag",
        **_passthrough_columns(
            "rerouted_flag", "is_partially_delivered", "delivery_type", "order_source"
        ),
        "dt": day_of("order_placed_at"),
    }


def shipment_columns() -> Columns:
    """Return the shipment table's dispatch and delivery columns, along with the courier."""
    return {
        "delivered_order_id": when(isnotnull("delivered_time"), col("order_id")),
        **_passthrough_columns("delivered_time"),
        "retailer_dispatch_time": "mid_mile_out_time_forward",
        "warehouse_dispatch_time": "first_mile_out_time_forward",
        **_passthrough_columns("first_ofd_time", "latest_ofd_time"),
        "flash_cancellation_time": "shipment_cancellation_time",
        "cancelled_after_ofd_flag": flag(is_cancelled_after_out_for_delivery()),
        "cx_delay_flag": "is_cust_logistics_delay",
        "wrong_pincode_flag": flag("wrong_address"),
        **_passthrough_columns("lbn", "partner_name"),
        "logistic_partner": "partner",
    }


def promise_columns(estimate_as_fallback: bool = False) -> Columns:
    """Return the deadline, delivery time, and SLA adherence and breach flags.

    Orders without a committed time have no deadline unless ``estimate_as_fallback`` is set.
    """
    fallback_col = "original_order_edd" if estimate_as_fallback else None
    deadline = end_of_day_deadline("committed_expected_delivery_date", fallback_col)
    delivery_time = reported_delivery_time()
    return {
        "end_edd_time": deadline,
        "delivery_time": delivery_time,
        "edt_adherence_flag": adherence_flag(deadline, delivery_time),
        "breached_flag": breach_flag(deadline, delivery_time),
    }


def turnaround_columns() -> Columns:
    """Return delivery turnaround in minutes, from placement and from the warehouse's ready time."""
    delivery_time = reported_delivery_time()
    return {
        "tat_placed_delivered": minutes_between("order_placed_at", delivery_time),
        "tat_placed_delivered_working_hrs": minutes_excluding_one_night(
            "order_placed_at", delivery_time
        ),
        "tat_rfd_delivered": minutes_between("warehouse_rfd_time", delivery_time),
    }


def warehouse_columns() -> Columns:
    """Return the picking and billing columns.

    An invoice dated at or after the ready time is a reissue and is not used as the billing time.
    """
    created_at = "min_task_created_time"
    assigned_at = "min_task_assigned_time"
    invoiced_at = col("min_store_invoice_generated_time")
    billable_at = "min_ready_for_billing_time"
    is_reissued = invoiced_at >= col("max_rfd_time")
    ready_at = coalesce("max_rfd_time", "first_mile_out_time_forward")
    picker_wait = minutes_between(created_at, assigned_at)
    return {
        "picker_task_creation_time": created_at,
        "picker_task_assigned_time": assigned_at,
        "wh_billing_time": when(is_reissued, col(billable_at)).otherwise(invoiced_at),
        **_passthrough_columns(billable_at),
        "cx_billing_time": "min_customer_invoice_generated_time",
        "picker_wait_time": picker_wait,
        "tat_picker_prioritization": picker_wait,
        "tat_picker_task_rfd": minutes_between(created_at, ready_at),
        "tat_picker_task_assigned_wh_billing": minutes_between(
            assigned_at, invoiced_at
        ),
        "delivery_charges_collected": "delivery_charge",
        "gmv": "total_amount",
    }


def confirmation_columns() -> Columns:
    """Return the confirmation call flags and turnaround time."""
    return {
        "is_doctor_program": flag("is_doctor_program"),
        "is_cc_skip": flag("is_cc_skip"),
        **_passthrough_columns("cc_tat"),
    }


def fee_columns() -> Columns:
    """Return the priority fee column."""
    return {"priority_fee_collected": "fee"}


def cashback_columns() -> Columns:
    """Return the cashback amount and credited flag. The amount is 0 until credited."""
    is_credited = col("is_credited") == 1
    return {
        "priority_delivery_cashback": when(is_credited, col("cashback")).otherwise(0),
        "cashback_credited_flag": zero_if_null("is_credited"),
    }


def segment_columns() -> Columns:
    """Return the customer segment and retailer type columns."""
    return {
        "loyalty_program_order_flag": "loyalty_order",
        "new_old_user_flag": user_age_label(),
        **_passthrough_columns("chronic_flag", "user_type_monthly", "tenant"),
        "retailer_type": retailer_label(is_franchise(), is_in_clinic()),
    }


def last_mile_columns() -> Columns:
    """Return the shipment's latest trip and task, first attempt time and pickup scan flag."""
    return {
        **_passthrough_columns("trip_id", "task_id", "last_mile_first_attempt_time"),
        "fm_pickup": matched_flag("scanned_at"),
    }


def stock_columns() -> Columns:
    """Return product counts and flag just-in-time orders their own system showed as fully in stock."""
    all_in_stock = when(is_new_system(), col("all_green_flag") == 1).otherwise(
        all_available()
    )
    return {
        **_passthrough_columns("total_ucodes", "green_ucodes"),
        "green_to_jit_flag": flag(all_in_stock & _is_jit()),
    }
