"""Priority delivery revenue and guarantee cashback costs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, count_if, isnotnull, when

from parcelclock.entities.money import (
    cast_money_total,
    aggregate_credits_by_order,
    get_guarantee_credits,
    priority_fees,
)
from parcelclock.entities.orders import priority_orders, text_order_id
from parcelclock.entities.segments import user_age_label
from parcelclock.entities.shipments import is_breached, get_reported_outcomes
from parcelclock.entities.warehouse import with_warehouse_aggregates
from parcelclock.functions.flags import first_matching_label, zero_if_null
from parcelclock.functions.times import week_start
from parcelclock.operators.joins import lookup_join
from parcelclock.operators.unions import union_all
from parcelclock.sources import DEFAULT_WINDOW, Lookback, Source, open_tables


def customer_segment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate priority orders, cancellations and GMV by tenant, new/old user and loyalty.

    GMV is counted once per warehouse order, even when it consolidates several orders.
    """
    tables = open_tables(spark, source)
    segment_cols = ["tenant", "new_old_user_flag", "loyalty_order"]
    checkouts = tables["customer_orders"].selectExpr(
        "order_id AS parent_order_id", "tenant", "user_type_monthly", "loyalty_order"
    )
    orders = lookup_join(
        priority_orders(tables), checkouts.distinct(), "parent_order_id"
    )
    orders = with_warehouse_aggregates(
        orders, tables["warehouse_orders"], gmv=F.max("total_amount")
    )
    # Grouping sets yield a row per order and per warehouse order in one pass; the other id is null.
    id_cols = ("order_id", "external_order_id")
    return (
        orders.withColumn("new_old_user_flag", user_age_label())
        .groupingSets(
            [(*segment_cols, id_col) for id_col in id_cols], *segment_cols, *id_cols
        )
        .agg(
            F.min("min_cancelled_time").alias("cancelled_at"), F.max("gmv").alias("gmv")
        )
        .groupBy(segment_cols)
        .agg(
            count("order_id").alias("orders"),
            count_if(isnotnull("order_id") & isnotnull("cancelled_at")).alias(
                "cancelled"
            ),
            cast_money_total(
                F.sum(when(isnotnull("external_order_id"), col("gmv")))
            ).alias("gmv"),
        )
    )


def cashback_reconciliation(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Reconcile SLA breaches with wallet credits to find missing, duplicate or unwarranted payouts."""
    tables = open_tables(spark, source)
    orders = (
        get_reported_outcomes(tables, window)
        .groupBy("order_id")
        .agg((count_if(is_breached()) > 0).alias("breached"))
    )
    order_credits = aggregate_credits_by_order(
        get_guarantee_credits(window.scan(tables["wallet_transactions"]))
    )
    credit_count = zero_if_null("credits")
    outcome_conditions = {
        "paid_without_breach": ~col("breached"),
        "unpaid": credit_count == 0,
        "paid": credit_count == 1,
    }
    return (
        orders.join(order_credits, "order_id", "left")
        .filter("breached OR credits > 0")
        .select(
            "order_id",
            credit_count.alias("credits"),
            cast_money_total("credited_amount").alias("credited_amount"),
            first_matching_label(outcome_conditions, "paid_repeatedly").alias(
                "outcome"
            ),
        )
    )


def priority_fee_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute priority fees minus guarantee cashback by placement week, with a running total.

    Each order contributes its maximum fee once. The four sources are unioned and grouped by
    order id, which replaces three joins with a single shuffle.
    """
    tables = open_tables(spark, source)
    facts = union_all(
        [
            priority_orders(tables).select("order_id", "order_placed_at"),
            tables["customer_orders"].select(
                text_order_id(),
                array_max("charges.priority_delivery_charge").alias("fee"),
            ),
            tables["child_orders"].select(
                col("external_id").alias("order_id"),
                array_max(priority_fees()).alias("fee"),
            ),
            get_guarantee_credits(tables["wallet_transactions"]).select(
                "order_id", "amount"
            ),
        ]
    ).dropna(how="all", subset=["order_placed_at", "fee", "amount"])
    orders = facts.groupBy("order_id").agg(
        week_start(F.min("order_placed_at")).alias("week_start"),
        F.max("fee").alias("fee"),
        F.sum("amount").alias("cashback"),
    )
    return (
        orders.filter(isnotnull("week_start"))
        .groupBy("week_start")
        .agg(
            count("*").alias("orders"),
            cast_money_total(F.sum("fee")).alias("fees"),
            cast_money_total(F.sum("cashback")).alias("cashback"),
        )
        .withColumn("margin", cast_money_total(col("fees") - col("cashback")))
        .withColumn(
            "running_margin",
            cast_money_total(F.sum("margin").over(Window.orderBy("week_start"))),
        )
    )
