"""Confirmation calls, fees and cashback from both order systems, keyed by a string order id.

Entries are not deduplicated. An order that exists in both systems, or has two fees, produces two
entries, and both appear in the report.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelclock.functions.flags import matched_flag
from parcelclock.functions.text import parse_int_amount
from parcelclock.operators.joins import JoinSkew, lookup_join
from parcelclock.operators.unions import union_with_schema
from parcelclock.plans.report.layouts import Layout


def build_confirmation_entries(layout: Layout) -> DataFrame:
    """Union confirmation calls with their skip flag, doctor program flag and turnaround time."""
    new_system_columns = {
        "order_id": "external_id",
        "is_cc_skip": col("is_draft_order") == 1,
        "is_doctor_program": col("is_teleconsult_order") == 1,
        "cc_tat": "cc_tat_overall",
    }
    return union_with_schema(
        "order_id string, is_cc_skip boolean, is_doctor_program boolean, cc_tat double",
        (layout.old_calls().filter("is_priority_delivery = 1"), {}),
        (layout.new_calls(), new_system_columns),
    )


def build_fee_entries(layout: Layout) -> DataFrame:
    """Union old-system charges and child order fees. Child orders without a fee get a null fee."""
    return union_with_schema(
        "order_id string, fee decimal(10,2)",
        (layout.old_charges(), {"fee": "priority_delivery_charge"}),
        (layout.new_fees(), {"order_id": "external_id"}),
    )


def build_cashback_entries(layout: Layout, credits: DataFrame) -> DataFrame:
    """Union cashback from both systems, in whole currency units, with a credited flag.

    The old system stores the credited flag directly. A new-system offer produces one credited row
    for each wallet guarantee credit in ``credits`` that matches its order id.
    """
    offers = layout.new_offers().selectExpr("id", "external_id AS order_id", "cashback")
    get_hot_keys = layout.profile.hot
    skew = JoinSkew(
        get_hot_keys("child_orders", "external_id"),
        get_hot_keys("wallet_transactions", "order_id"),
    )
    offers_with_credits = lookup_join(
        offers, credits.select("order_id", "is_credit"), "order_id", heat=skew
    )
    return union_with_schema(
        "order_id string, is_credited int, cashback int",
        (
            layout.old_cashbacks(),
            {"cashback": parse_int_amount("priority_delivery_cashback")},
        ),
        (offers_with_credits, {"is_credited": matched_flag("is_credit")}),
    )
