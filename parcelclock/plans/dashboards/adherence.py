"""Delivery SLA adherence by day, location, channel and hour."""

from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    hour,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from parcelclock.entities.orders import CITY
from parcelclock.entities.segments import is_franchise, is_in_clinic, retailer_label
from parcelclock.entities.shipments import (
    count_outcomes,
    is_breached,
    get_promise_outcomes,
    get_reported_outcomes,
)
from parcelclock.functions.flags import zero_if_null, ratio
from parcelclock.functions.times import day_of
from parcelclock.operators.joins import lookup_join
from parcelclock.operators.ranking import get_top_n_per_group
from parcelclock.operators.unions import union_all
from parcelclock.sources import DEFAULT_WINDOW, Lookback, Source, open_tables

_CUBE_DIMENSIONS = ("mercury_client", "delivery_type", "retailer_type")


def daily_city_scorecard(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Count orders, cancellations and SLA outcomes per order date and city, using report rules."""
    outcomes = get_reported_outcomes(open_tables(spark, source), window)
    return count_outcomes(
        outcomes.withColumn("order_date", day_of("order_placed_at")),
        ["order_date", CITY],
        cancelled=isnotnull("min_cancelled_time"),
    ).withColumn("on_time_rate", ratio(col("judged") - col("breached"), "judged"))


def adherence_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a cube of breach rates over sales channel, delivery type and retailer type.

    ``grouping_level`` distinguishes subtotals from null dimension values. It is a bitmask of the
    rolled-up dimensions, with values 4, 2 and 1 respectively.
    """
    tables = open_tables(spark, source)
    retailers = (
        tables["partners"]
        .groupBy("partner_id")
        .agg(
            bool_or(is_franchise()).alias("franchise"),
            bool_or(is_in_clinic()).alias("in_clinic"),
        )
    )
    order_cells = (
        lookup_join(get_promise_outcomes(tables), retailers, "partner_id", unique=True)
        .withColumn("retailer_type", retailer_label(col("franchise"), col("in_clinic")))
        .groupBy("order_id", *_CUBE_DIMENSIONS)
        .agg(bool_or(is_breached()).alias("late"))
    )
    # Nearly all orders belong to one cube cell, so their counts are additive. Pre-aggregate them to
    # avoid expanding every order eight times. Only multi-cell orders keep their ID for deduplication.
    in_multiple_cells = count("*").over(Window.partitionBy("order_id")) > 1
    pre_aggregated = (
        order_cells.withColumn("straddler", when(in_multiple_cells, col("order_id")))
        .groupBy("straddler", *_CUBE_DIMENSIONS)
        .agg(
            count("*").alias("orders"),
            count("late").alias("judged"),
            count_if("late").alias("breached"),
        )
    )
    count_cols = ("orders", "judged", "breached")
    grouping_sets = [
        ("straddler", *dimensions)
        for size in range(len(_CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(_CUBE_DIMENSIONS, size)
    ]
    count_cap = when(isnotnull("straddler"), 1)
    return (
        pre_aggregated.groupingSets(grouping_sets, "straddler", *_CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .groupBy("grouping_level", *_CUBE_DIMENSIONS)
        .agg(*(F.sum(least(name, count_cap)).alias(name) for name in count_cols))
        .withColumn("breach_rate", ratio("breached", "judged"))
    )


def placement_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute volume and breach rate by placement hour for all 168 hours of the week (Monday = 1)."""
    group_cols = ["order_weekday", "order_placed_hour"]
    count_cols = ("orders", "judged", "breached")
    outcomes = get_promise_outcomes(open_tables(spark, source)).filter(
        isnotnull("order_placed_at")
    )
    outcomes = outcomes.withColumns(
        {
            "order_weekday": weekday(day_of("order_placed_at")) + 1,
            "order_placed_hour": hour("order_placed_at"),
        }
    )
    hour_spine = spark.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) + 1 AS order_weekday", "int(id % 24) AS order_placed_hour"
    )
    return (
        union_all([count_outcomes(outcomes, group_cols), hour_spine])
        .groupBy(group_cols)
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in count_cols))
        .withColumns(
            {
                "breach_rate": ratio("breached", "judged"),
                "order_share": ratio(
                    "orders", F.sum("orders").over(Window.partitionBy())
                ),
            }
        )
    )


def rolling_adherence_trend(
    spark: SparkSession, source: Source, window: Lookback = DEFAULT_WINDOW
) -> DataFrame:
    """Compute current and prior-week rolling 7-day breach rates per city and day in the window."""
    outcomes = get_promise_outcomes(open_tables(spark, source))
    evaluated_orders = outcomes.withColumn(
        "order_date", day_of("order_placed_at")
    ).filter(isnotnull(CITY) & isnotnull("order_date") & isnotnull(is_breached()))
    first_day = window.start - timedelta(days=13)
    in_date_range = col("order_date").between(first_day, window.as_of)
    day_counts = struct("order_date", struct("judged", "breached"))
    daily_outcomes = (
        count_outcomes(evaluated_orders, [CITY, "order_date"])
        .groupBy(CITY)
        # The collected list is bounded: at most one entry per day in the date range.
        .agg(
            map_from_entries(collect_list(when(in_date_range, day_counts))).alias(
                "days"
            )
        )
        .withColumn("order_date", explode(sequence(lit(first_day), lit(window.as_of))))
        .withColumn("day", try_element_at("days", "order_date"))
        .select(
            CITY,
            "order_date",
            zero_if_null("day.judged").alias("judged"),
            zero_if_null("day.breached").alias("breached"),
        )
    )

    def compute_rate_7d(days_ago: int) -> Column:
        week_window = (
            Window.partitionBy(CITY)
            .orderBy("order_date")
            .rowsBetween(-days_ago - 6, -days_ago)
        )
        return ratio(
            F.sum("breached").over(week_window), F.sum("judged").over(week_window)
        )

    rates = daily_outcomes.withColumns(
        {"rate_7d": compute_rate_7d(0), "previous_rate_7d": compute_rate_7d(7)}
    )
    return window.scan(rates, by="order_date")


def worst_pincodes_per_city(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return each city's top pincodes by breached orders, with their share of the city's breaches."""
    outcomes = get_promise_outcomes(open_tables(spark, source))
    outcomes_with_location = outcomes.filter(
        isnotnull(CITY) & isnotnull("delivery_pincode")
    )
    city_breaches = F.sum("breached").over(Window.partitionBy(CITY))
    pincodes = (
        count_outcomes(outcomes_with_location, [CITY, "delivery_pincode"])
        .filter("breached > 0")
        .withColumn("city_share", ratio("breached", city_breaches))
    )
    sort_cols = [desc("breached"), "judged", "delivery_pincode"]
    return get_top_n_per_group(
        pincodes, [CITY], sort_cols, limit, "pincode_rank"
    ).select(
        CITY, "pincode_rank", "delivery_pincode", "judged", "breached", "city_share"
    )
