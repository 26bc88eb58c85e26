"""Normalize the report's raw sources: flatten arrays, deduplicate logs and extract ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    isnotnull,
    lit,
    posexplode,
)

from parcelclock.entities.money import (
    breach_offers,
    get_guarantee_credits,
    priority_fees,
)
from parcelclock.entities.stock import compute_new_system_availability
from parcelclock.functions import ColumnOrName
from parcelclock.functions.flags import matched_flag
from parcelclock.functions.text import parse_decimal_amount
from parcelclock.functions.times import parse_utc_as_local
from parcelclock.operators.joins import lookup_join
from parcelclock.operators.ranking import get_latest_per_key
from parcelclock.operators.unions import union_with_schema, union_all
from parcelclock.sources import DEFAULT_WINDOW, Lookback, Source, open_tables

_LEDGER_SCHEMA = "order_system string, order_id string, entry_kind string, amount decimal(10,2), entry_date date"


def latest_first_mile_log(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return the latest pickup scan per parcel label, in local time. Unparseable times rank last."""
    scans = window.scan(open_tables(spark, source)["first_mile_logs"]).select(
        "lbn",
        "fm_aggregator_id",
        parse_utc_as_local("created_on").alias("fm_created_on"),
    )
    return get_latest_per_key(scans, ["lbn"], ["fm_created_on", "fm_aggregator_id"])


def child_order_availability(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return total and in-stock product counts and an all-in-stock flag per new-system order.

    Counts cover distinct products within the lookback window.
    """
    return compute_new_system_availability(
        open_tables(spark, source)["child_orders"], window
    )


def flatten_child_commitments(spark: SparkSession, source: Source) -> DataFrame:
    """Explode new-system charges and cashback offers into one row each, with the array index."""
    child_orders = open_tables(spark, source)["child_orders"]

    def explode_entries(
        kind: str, array_field: str, type_field: str, amount_field: str
    ) -> DataFrame:
        exploded = posexplode(f"commitments.{array_field}").alias(
            "entry_index", "entry"
        )
        return (
            child_orders.select("id", "external_id", "dt", exploded)
            .filter(isnotnull("entry"))
            .select(
                col("id").alias("child_order_id"),
                lit(kind).alias("kind"),
                "entry_index",
                "external_id",
                col(f"entry.{type_field}").alias("entry_type"),
                col(f"entry.{amount_field}").alias("amount"),
                "dt",
            )
        )

    charges = explode_entries(
        "charge", "charges", "charges_type", "charges_applicablevalue"
    )
    offers = explode_entries(
        "gratification",
        "gratifications",
        "gratificationdetail_type",
        "gratificationdetail_amount",
    )
    return union_all([charges, offers])


def unified_order_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Union all priority fees and cashback offers from both order systems into a common schema."""
    tables = open_tables(spark, source)
    old_orders = tables["customer_orders"].withColumn("order_system", lit("old"))
    new_orders = tables["child_orders"].withColumns(
        {"order_system": lit("new"), "order_id": col("external_id")}
    )

    def build_union_input(
        orders: DataFrame,
        kind: str,
        entries: ColumnOrName,
        amount: ColumnOrName,
        date_col: str,
    ) -> tuple[DataFrame, dict[str, Column | str]]:
        column_mapping = {
            "entry_kind": lit(kind),
            "amount": amount,
            "entry_date": date_col,
        }
        return orders.withColumn("entry", explode(entries)), column_mapping

    charges = array_compact("charges")
    cashbacks = array_compact("cashbacks")
    cashback_amount = parse_decimal_amount("entry.priority_delivery_cashback")
    return union_with_schema(
        _LEDGER_SCHEMA,
        build_union_input(
            old_orders,
            "fee",
            charges,
            "entry.priority_delivery_charge",
            "entry.created_at",
        ),
        build_union_input(
            old_orders, "cashback", cashbacks, cashback_amount, "entry.dt"
        ),
        build_union_input(new_orders, "fee", priority_fees(), "entry", "dt"),
        build_union_input(new_orders, "cashback", breach_offers(), "entry", "dt"),
    )


def wallet_credit_order_ids(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Return recent guarantee credits with the parsed order id and a child order match flag."""
    tables = open_tables(spark, source)
    credits = get_guarantee_credits(window.scan(tables["wallet_transactions"]))
    child_order_counts = (
        tables["child_orders"].groupBy(col("external_id").alias("order_id")).count()
    )
    return lookup_join(credits, child_order_counts, "order_id", unique=True).select(
        "id",
        col("vendor_order_id").alias("parent_order_id"),
        col("order_id").alias("child_order_id"),
        "amount",
        matched_flag("count").alias("known_child"),
    )
