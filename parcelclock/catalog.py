"""Registry of queries by subject. Each takes a session and a source, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from parcelclock.jobs import (
    activity,
    extracts,
    merges,
    nightly,
    refresh,
    staging,
    status_history,
)
from parcelclock.models import (
    breach_risk,
    delay_effects,
    delivery_time,
    service_tiers,
    volume,
)
from parcelclock.plans.analyses import (
    breaches,
    changes,
    last_mile,
    losses,
    order_groups,
    picking,
    stock,
)
from parcelclock.plans.audits import clocks, keys, published
from parcelclock.plans.dashboards import adherence, flow, revenue
from parcelclock.plans.report import feeds, sections, variants
from parcelclock.streaming import (
    availability,
    completions,
    overdue,
    parcels,
    task_activity,
    wallet,
)
from parcelclock.streaming.job import StreamJob

Query = Callable[..., DataFrame]

SUBJECTS: dict[str, tuple[Query, ...]] = {
    "Publishing": (
        nightly.priority_report_daily_run,
        nightly.priority_report_full,
        staging.stage_priority_orders,
        staging.stage_recent_shipments,
        staging.stage_item_availability,
        staging.stage_shipment_milestones,
        extracts.report_rolling_overwrite,
        refresh.report_incremental_refresh,
        merges.milestone_incremental_merge,
        merges.shipment_snapshot_upsert,
        status_history.shipment_status_history,
        activity.approx_rolling_shipments,
    ),
    "Report sections": (
        sections.report_order_columns,
        sections.report_shipment_columns,
        sections.report_promise_flags,
        sections.report_delivery_turnaround,
        sections.report_warehouse_turnaround,
        sections.report_confirmation_flags,
        sections.report_priority_fees,
        sections.report_cashback,
        sections.report_customer_and_retailer,
        sections.report_last_mile_links,
        sections.report_green_to_jit,
    ),
    "Report feeds and variants": (
        feeds.latest_first_mile_log,
        feeds.child_order_availability,
        feeds.flatten_child_commitments,
        feeds.unified_order_ledger,
        feeds.wallet_credit_order_ids,
        variants.promise_deadline_fallback,
        variants.working_minutes_all_nights,
        variants.one_row_per_order,
    ),
    "Audits": (
        keys.lookup_key_audit,
        keys.report_fanout_audit,
        keys.join_coverage_by_day,
        keys.latest_task_flag_audit,
        keys.order_system_overlap,
        keys.approx_hot_join_keys,
        clocks.lookback_window_audit,
        clocks.late_arrival_profile,
        clocks.milestone_order_violations,
        clocks.delivery_time_disagreement,
        published.report_null_profile,
        published.report_restatements,
        published.unjudged_orders,
    ),
    "Dashboards": (
        adherence.daily_city_scorecard,
        adherence.adherence_cube,
        adherence.placement_hour_profile,
        adherence.rolling_adherence_trend,
        adherence.worst_pincodes_per_city,
        flow.fulfilment_funnel,
        flow.open_orders_by_hour,
        flow.warehouse_stage_percentiles,
        flow.approx_turnaround_percentiles,
        flow.courier_scorecard,
        revenue.customer_segment_summary,
        revenue.cashback_reconciliation,
        revenue.priority_fee_margin,
    ),
    "Analyses": (
        breaches.breach_stage_attribution,
        breaches.breach_audit_sample,
        changes.breach_change_drivers,
        picking.picker_queue_overtakes,
        last_mile.delivery_attempts,
        last_mile.task_status_transitions,
        last_mile.trip_summary,
        last_mile.status_at_deadline,
        stock.green_to_jit_by_partner,
        stock.top_unavailable_products,
        stock.availability_at_billing,
        stock.stockout_spells,
        losses.cancellation_stages,
        losses.cold_chain_exposure,
        order_groups.linked_order_groups,
    ),
    "Streams": (
        parcels.stream_shipment_milestones,
        parcels.stream_first_mile_state,
        task_activity.stream_hourly_task_status,
        task_activity.stream_task_activity_bursts,
        completions.stream_task_completions,
        wallet.stream_wallet_credits,
        availability.stream_item_availability,
        overdue.stream_overdue_orders,
    ),
    "Models": (
        breach_risk.breach_risk_model,
        delivery_time.delivery_time_model,
        delay_effects.adjusted_delay_effects,
        volume.order_volume_forecast,
        service_tiers.pincode_service_clusters,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for queries in SUBJECTS.values() for query in queries
}

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        parcels.ShipmentMilestones,
        parcels.FirstMileState,
        task_activity.HourlyTaskStatus,
        task_activity.TaskActivityBursts,
        completions.TaskCompletions,
        wallet.WalletCredits,
        availability.ItemAvailability,
        overdue.OverdueOrders,
    )
}
