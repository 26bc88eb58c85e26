"""Priority fees, cashback offers and the wallet credits that pay them, in both order systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from parcelclock.functions import ColumnOrName
from parcelclock.functions.flags import zero_if_null
from parcelclock.functions.text import last_token

# Values that identify the priority fee and delivery guarantee in the new order system and wallet.
PRIORITY_FEE_TYPE = "EXPRESS_CHARGE"
BREACH_OFFER_TYPE = "PRIORITY_DELIVERY_BREACH"
COMPENSATION_REASON = 3
GUARANTEE_PHRASE = "Priority Delivery Guarantee against order"


def cast_money_total(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for published totals, replacing null with 0."""
    return zero_if_null(amount).cast("decimal(20,2)")


def priority_fees() -> Column:
    """Return an array of a child order's priority fees."""
    fees = F.filter(
        "commitments.charges", lambda charge: charge.charges_type == PRIORITY_FEE_TYPE
    )
    return fees.charges_applicablevalue


def breach_offers() -> Column:
    """Return an array of the cashback amounts offered if a child order's promise is breached."""
    offers = F.filter(
        "commitments.gratifications",
        lambda offer: offer.gratificationdetail_type == BREACH_OFFER_TYPE,
    )
    return offers.gratificationdetail_amount


def get_guarantee_credits(transactions: DataFrame) -> DataFrame:
    """Filter to guarantee credits, parsing ``order_id`` from the last token of ``reason_info``."""
    return transactions.filter(
        (col("reason") == COMPENSATION_REASON)
        & (col("is_credit") == 1)
        & col("reason_info").contains(GUARANTEE_PHRASE)
    ).withColumn("order_id", last_token("reason_info"))


def aggregate_credits_by_order(credits: DataFrame) -> DataFrame:
    """Compute the count (``credits``) and sum (``credited_amount``) of credits per ``order_id``."""
    return credits.groupBy("order_id").agg(
        count("*").alias("credits"),
        cast_money_total(F.sum("amount")).alias("credited_amount"),
    )
