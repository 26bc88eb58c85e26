"""The full priority delivery report and its control totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from parcelclock.operators.counting import count_distinct_by_group
from parcelclock.plans.report import columns
from parcelclock.plans.report.lookups import ReportSources

# The published table's 72 columns. Do not reorder: the table is loaded by column position.
REPORT_COLUMNS = """
    order_id wh_order_id delivered_order_id mercury_client order_status supplier_city_name
    delivery_city_name asset_name destination_pincode sprinter_name trip_id task_id
    order_placed_date order_placed_time order_placed_hour cancellation_time end_edd_time
    delivered_time picker_task_creation_time picker_task_assigned_time wh_billing_time
    min_ready_for_billing_time cx_billing_time retailer_dispatch_time warehouse_dispatch_time
    first_ofd_time latest_ofd_time flash_cancellation_time cancelled_after_ofd_flag
    last_mile_first_attempt_time edt_adherence_flag breached_flag is_doctor_program is_cc_skip
    cx_delay_flag jit_flag sidelined_flag wrong_pincode_flag cc_tat tat_placed_delivered
    tat_placed_delivered_working_hrs picker_wait_time tat_picker_prioritization tat_rfd_delivered
    tat_picker_task_rfd tat_picker_task_assigned_wh_billing delivery_charges_collected
    priority_fee_collected loyalty_program_order_flag gmv new_old_user_flag chronic_flag
    priority_delivery_cashback cashback_credited_flag marketplace_flag rfd_time refrigerated_flag
    rerouted_flag is_partially_delivered user_type_monthly tenant retailer_type delivery_type
    fm_pickup order_source lbn partner_name logistic_partner total_ucodes green_ucodes
    green_to_jit_flag dt
""".split()


def priority_report(
    sources: ReportSources, estimate_as_fallback: bool = False
) -> DataFrame:
    """Build the 72-column report: one row per priority order row and combination of lookup matches.

    The five joins on order id are adjacent so they share one shuffle, and the widest lookups are
    joined last. With ``estimate_as_fallback``, orders without a committed time are evaluated
    against their original delivery estimate.
    """
    sources.profile.scan_all()
    joined_df = sources.orders(
        sources.old_stock(),
        sources.new_stock(),
        sources.confirmations(),
        sources.fees(),
        sources.cashbacks(),
        sources.customers(),
        sources.warehouse(),
        sources.shipments(
            sources.pickups(), sources.milestones(), sources.latest_tasks()
        ),
        sources.partners(),
    )
    column_exprs = (
        columns.order_columns()
        | columns.shipment_columns()
        | columns.promise_columns(estimate_as_fallback)
        | columns.turnaround_columns()
        | columns.warehouse_columns()
        | columns.confirmation_columns()
        | columns.fee_columns()
        | columns.cashback_columns()
        | columns.segment_columns()
        | columns.last_mile_columns()
        | columns.stock_columns()
    )
    return joined_df.select(
        columns.to_select_list({name: column_exprs[name] for name in REPORT_COLUMNS})
    )


def compute_control_totals(report: DataFrame) -> DataFrame:
    """Count distinct orders per report date: total, delivered, on time and late."""
    return count_distinct_by_group(
        report,
        ["dt"],
        "order_id",
        "orders",
        delivered=isnotnull("delivered_order_id"),
        adhered=col("edt_adherence_flag") == 1,
        breached=col("breached_flag") == 1,
    )
