"""Completeness and restatement audits of the published report."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from parcelclock.entities.shipments import is_breached, get_reported_outcomes
from parcelclock.functions.flags import first_matching_label, ratio
from parcelclock.functions.times import day_of
from parcelclock.plans.report.full import priority_report
from parcelclock.plans.report.lookups import ReportSources
from parcelclock.sources import DEFAULT_WINDOW, Lookback, Source, Tables, open_tables

# Default values that the report substitutes for nulls, which can mask missing upstream data.
_DEFAULTS = {
    "new_old_user_flag": "Old User",
    "retailer_type": "Others",
} | dict.fromkeys(
    """
    cancelled_after_ofd_flag edt_adherence_flag breached_flag is_doctor_program is_cc_skip jit_flag
    wrong_pincode_flag priority_delivery_cashback cashback_credited_flag fm_pickup green_to_jit_flag
    """.split(),
    0,
)


def report_null_profile(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Compute daily null and default rates per report column. A spike indicates a broken feed."""
    report = priority_report(ReportSources(open_tables(spark, source), window))
    return profile_nulls(report, _DEFAULTS)


def profile_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Count nulls and defaults per ``dt`` and column in one pass, with daily and overall rates."""

    def count_missing(name: str) -> Column:
        is_default = col(name) == defaults[name] if name in defaults else lit(False)
        null_count = count_if(isnull(name)).alias("null_rows")
        return struct(null_count, count_if(is_default).alias("default_rows")).alias(
            name
        )

    def compute_overall_share(count_col: str) -> Column:
        column_window = Window.partitionBy("column_name")
        return F.sum(count_col).over(column_window) / F.sum("row_count").over(
            column_window
        )

    profiled_cols = [name for name in df.columns if name != "dt"]
    return (
        df.groupBy("dt")
        .agg(count("*").alias("row_count"), *map(count_missing, profiled_cols))
        .unpivot(["dt", "row_count"], profiled_cols, "column_name", "gaps")
        .select(
            "dt",
            "column_name",
            "row_count",
            "gaps.null_rows",
            ratio("gaps.null_rows", "row_count").alias("null_share"),
            compute_overall_share("gaps.null_rows").alias("usual_share"),
            "gaps.default_rows",
            ratio("gaps.default_rows", "row_count").alias("default_share"),
            compute_overall_share("gaps.default_rows").alias("usual_default_share"),
        )
    )


def report_restatements(
    spark: SparkSession,
    source: Source,
    window: Lookback = DEFAULT_WINDOW,
    days_back: int = 7,
) -> DataFrame:
    """Count orders whose SLA outcome changed in the last ``days_back`` days, per order date.

    Every run recomputes its whole window, so this shows how long a day's metrics take to stabilize.
    Both snapshots share a start date and exclude partitions after their as-of date, so they differ
    only by late-arriving data. If the window starts after the earlier as-of date, every order's
    previous outcome is ``absent``.
    """
    tables = open_tables(spark, source)
    previous_as_of = window.as_of - timedelta(days=days_back)
    previous_window = Lookback(
        previous_as_of, max(window.days - days_back, 0), closed=True
    )
    previous_outcomes = _get_sla_outcomes(tables, previous_window).filter(
        lit(previous_as_of >= window.start)
    )
    previous_outcomes = previous_outcomes.selectExpr(
        "order_id", "verdict AS verdict_before"
    )
    return (
        _get_sla_outcomes(tables, replace(window, closed=True))
        .filter(col("order_date") <= previous_as_of)
        .join(previous_outcomes, "order_id", "left")
        .fillna({"verdict_before": "absent"})
        .filter("verdict_before != verdict")
        .groupBy("order_date", "verdict_before", col("verdict").alias("verdict_now"))
        .agg(count("*").alias("orders"))
    )


def unjudged_orders(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Count orders per order date by SLA outcome, or by the reason they have none.

    The report evaluates only delivered orders, so an undelivered parcel never counts as a breach.
    ``rate_with_overdue`` is the breach rate with overdue orders counted as breaches.
    """
    outcome = col("verdict")
    is_overdue = day_of("deadline") <= window.as_of
    state_conditions = {
        "breached": outcome == "breached",
        "adhered": outcome == "adhered",
        "cancelled": col("cancelled"),
        "no_deadline": isnull("deadline"),
        "overdue": is_overdue,
        "not_yet_due": ~is_overdue,
    }
    evaluated_count = col("breached") + col("adhered")
    missed_count = col("breached") + col("overdue")
    return (
        _get_sla_outcomes(open_tables(spark, source), window)
        .withColumn("state", first_matching_label(state_conditions))
        .groupBy("order_date")
        .agg(
            *(
                count_if(col("state") == state).alias(state)
                for state in state_conditions
            )
        )
        .withColumn("breach_rate", ratio("breached", evaluated_count))
        .withColumn(
            "rate_with_overdue", ratio(missed_count, evaluated_count + col("overdue"))
        )
    )


def _get_sla_outcomes(tables: Tables, window: Lookback) -> DataFrame:
    any_breached = bool_or(is_breached())
    return (
        get_reported_outcomes(tables, window)
        .groupBy("order_id")
        .agg(
            day_of(F.min("order_placed_at")).alias("order_date"),
            first_matching_label(
                {"breached": any_breached, "adhered": ~any_breached}, "unknown"
            ).alias("verdict"),
            F.max("deadline").alias("deadline"),
            bool_or(isnotnull("min_cancelled_time")).alias("cancelled"),
        )
    )
