"""Forecast daily priority order volume per city, two weeks ahead by default."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    floor,
    greatest,
    inline,
    lit,
    median,
    pmod,
    sqrt,
    struct,
    when,
)

from parcelclock.entities.orders import CITY, priority_orders
from parcelclock.functions.flags import zero_if_null, ratio
from parcelclock.functions.times import day_of
from parcelclock.operators.unions import union_all
from parcelclock.paths import materialize
from parcelclock.sources import Source, open_tables

_SHARE_HALF_LIFE_DAYS = 28
_MIN_TREND_DAYS = 28


def order_volume_forecast(
    spark: SparkSession,
    source: Source,
    split_day: date = date(2024, 6, 17),
    horizon: int = 14,
    half_life_days: float = 56,
) -> DataFrame:
    """Return forecast and actual daily orders per city, fitted on orders before ``split_day``.

    Most cities have too few orders to estimate weekly seasonality, so the forecast is top-down: the
    total is forecast and then allocated by each city's recent share. All history is used, with
    exponentially decaying weights.
    """
    day = datediff(day_of("order_placed_at"), lit(split_day)).alias("day")
    orders = (
        priority_orders(open_tables(spark, source))
        .select(CITY, day, "order_id")
        .dropna()
    )
    order_counts = orders.groupBy(CITY, "day").agg(
        count_distinct("order_id").alias("orders")
    )
    daily_orders = materialize(order_counts, "daily-orders")
    history = daily_orders.filter("day < 0")

    forecast_array = collect_list(struct("day", "total"))
    totals = (
        forecast_totals(history, horizon, half_life_days).agg(forecast_array).scalar()
    )
    weighted_orders = F.sum(
        col("orders") * F.pow(2.0, col("day") / _SHARE_HALF_LIFE_DAYS)
    )
    return (
        history.groupBy(CITY)
        .agg(
            ratio(
                weighted_orders, F.sum(weighted_orders).over(Window.partitionBy())
            ).alias("share")
        )
        .withColumn("totals", totals)
        .select(CITY, "share", inline("totals"))
        .join(daily_orders, [CITY, "day"], "left")
        .select(
            CITY,
            date_add(lit(split_day), "day").alias("order_date"),
            zero_if_null("orders").alias("actual_orders"),
            zero_if_null(col("share") * col("total")).alias("forecast_orders"),
        )
    )


def forecast_totals(
    history: DataFrame, horizon: int, half_life_days: float
) -> DataFrame:
    """Forecast ``total`` for each ``day`` from 0 onward as a linear trend times weekly seasonality.

    The window functions process one row per day, regardless of order volume.
    """
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(pmod("day", 7))
    day, orders = col("day"), col("orders")
    weight = when(day < 0, F.pow(2.0, day / half_life_days))

    def weighted_sum(value: Column, window: WindowSpec) -> Column:
        return F.sum(weight * value).over(window)

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return ratio(weighted_sum(value, window), F.sum(weight).over(window))

    # Centre within each weekday so that weekly seasonality does not bias the slope.
    centred_day = day - weighted_mean(day, weekday_window)
    slope = ratio(
        weighted_sum(col("apart") * orders, global_window),
        weighted_sum(F.pow("apart", 2), global_window),
    )
    slope = zero_if_null(
        when(count(weight).over(global_window) >= _MIN_TREND_DAYS, slope)
    )
    trend = weighted_mean(orders, global_window) + slope * (
        day - weighted_mean(day, global_window)
    )

    def smoothed_sum(value: Column) -> Column:
        return zero_if_null(weighted_sum(value, weekday_window)) + 1

    return (
        _replace_outlier_days(_compute_daily_totals(history, horizon))
        .withColumn("apart", centred_day)
        .withColumn("trend", greatest(trend, lit(0.0)))
        .withColumn(
            "total", col("trend") * smoothed_sum(orders) / smoothed_sum(col("trend"))
        )
        .filter(day >= 0)
        .select("day", "total")
    )


def _compute_daily_totals(history: DataFrame, horizon: int) -> DataFrame:
    """Return daily totals from the first order to the horizon. Future days have null ``orders``.

    Days without orders are zero-filled, but an entirely empty week is treated as missing data.
    """
    weeks = history.selectExpr("day - pmod(day, 7) AS first_day").distinct()
    past_days = weeks.selectExpr(
        "explode(sequence(first_day, first_day + 6)) AS day", "0 AS orders"
    )
    future_days = history.sparkSession.range(0, horizon, numPartitions=1).selectExpr(
        "int(id) AS day"
    )
    return (
        union_all([history, past_days, future_days])
        .groupBy("day")
        .agg(F.sum("orders").alias("orders"))
        .withColumn("so_far", F.sum("orders").over(Window.orderBy("day")))
        .filter("so_far > 0")
    )


def _replace_outlier_days(totals: DataFrame) -> DataFrame:
    """Replace outliers, such as sale days, with the count expected from week and weekday medians."""
    week_window = Window.partitionBy(floor(col("day") / 7))
    weekday_window = Window.partitionBy(pmod("day", 7))
    orders, expected = col("orders"), col("usual")
    # Allow for Poisson noise, which is about the square root of the count.
    is_outlier = F.abs(orders - expected) > expected / 10 + 3 * sqrt(expected + 1)
    return (
        totals.withColumn("of_week", ratio(orders, avg(orders).over(week_window)))
        .withColumn("pattern", median("of_week").over(weekday_window))
        .withColumn(
            "usual", col("pattern") * median(ratio(orders, "pattern")).over(week_window)
        )
        .select("day", when(is_outlier, expected).otherwise(orders).alias("orders"))
    )
