"""Rate-mix decomposition of the change in breach rate between two periods."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from parcelclock.entities.orders import CITY, priority_orders, with_deadline
from parcelclock.entities.shipments import is_breached
from parcelclock.functions.flags import zero_if_null, ratio
from parcelclock.functions.times import day_of
from parcelclock.operators.counting import count_distinct_by_group
from parcelclock.operators.joins import lookup_join
from parcelclock.sources import Source, open_tables

Period = tuple[date, date]

_DIMENSIONS = (CITY, "partner_id", "delivery_type", "partner")


def breach_change_drivers(
    spark: SparkSession,
    source: Source,
    before: Period = (date(2024, 6, 3), date(2024, 6, 16)),
    after: Period = (date(2024, 6, 17), date(2024, 6, 30)),
) -> DataFrame:
    """Decompose the change in breach rate by city, partner, delivery type and courier.

    For each dimension value, ``rate_effect`` comes from the change in its own breach rate and
    ``mix_effect`` from the change in its share of orders. Within a dimension, the effects sum to
    the total change.
    """
    tables = open_tables(spark, source)
    in_before, in_after = (
        day_of("order_placed_at").between(*period) for period in (before, after)
    )
    orders = with_deadline(priority_orders(tables)).filter(
        isnotnull("deadline") & (in_before | in_after)
    )
    deliveries = (
        tables["shipments"]
        .filter(isnotnull("delivered_time"))
        .groupBy("reference_id", "partner")
        .agg(F.max("delivered_time").alias("last_delivery"))
    )
    delivered_orders = lookup_join(
        orders, deliveries, "reference_id", "inner"
    ).withColumns(
        {"late": is_breached()}
        | {name: col(name).cast("string") for name in _DIMENSIONS}
    )
    id_columns = ["order_id", "order_placed_at", "late"]
    counts = count_distinct_by_group(
        delivered_orders.unpivot(
            id_columns, list(_DIMENSIONS), "dimension", "dimension_value"
        ),
        ["dimension", "dimension_value"],
        "order_id",
        "orders",
        judged_before=in_before,
        breached_before=in_before & col("late"),
        judged_after=in_after,
        breached_after=in_after & col("late"),
    ).drop("orders")

    def get_order_share(period: str) -> Column:
        dimension_total = F.sum(f"judged_{period}").over(
            Window.partitionBy("dimension")
        )
        return zero_if_null(ratio(f"judged_{period}", dimension_total))

    # A value with no orders in one period uses the other period's rate, so it has only a mix effect.
    rates = [
        ratio(f"breached_{period}", f"judged_{period}")
        for period in ("before", "after")
    ]
    old_rate = coalesce(*rates)
    new_rate = coalesce(*reversed(rates))
    old_share = get_order_share("before")
    new_share = get_order_share("after")
    return counts.withColumns(
        {
            "rate_effect": (new_rate - old_rate) * (old_share + new_share) / 2,
            "mix_effect": (new_share - old_share) * (old_rate + new_rate) / 2,
        }
    )
