"""Tests that models outperform their baselines on held-out orders without data leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, pmod, sequence, when

from parcelclock.models.breach_risk import BreachRiskModel, breach_risk_model
from parcelclock.models.delay_effects import adjusted_delay_effects, fit_ridge_effects
from parcelclock.models.delivery_time import DeliveryTimeModel, delivery_time_model
from parcelclock.models.examples import get_placed_orders
from parcelclock.models.service_tiers import pincode_service_clusters, assign_tiers
from parcelclock.models.volume import order_volume_forecast
from parcelclock.sources import open_tables
from tests.support.compare import assert_same_rows, to_sorted_rows, fetch_sql_rows
from tests.support.tables import (
    parse_time,
    make_df,
    make_order,
    make_shipment,
    write_tables,
)

EXAMPLES_SQL = """
    SELECT order_id, min(order_placed_at) >= DATE '2024-06-10' AS scored,
        (max(delivered_time) > max(deadline))::INT AS breached,
        date_diff('second', min(order_placed_at), max(delivered_time)) / 60 AS minutes
    FROM priority_pairs
    GROUP BY order_id
"""


def query_examples(folder, columns: str, condition: str) -> list[tuple]:
    return fetch_sql_rows(
        folder, f"SELECT {columns} FROM ({EXAMPLES_SQL}) WHERE {condition}"
    )


def test_breach_risk_meets_auc_and_calibration_thresholds(spark, sample_data):
    scored = breach_risk_model(spark, sample_data("sf0.1")).toPandas()
    ranks = scored.breach_probability.rank()[scored.breached == 1]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))
    assert len(scored) >= 2_000 and auc >= 0.72
    assert abs(scored.breach_probability.mean() - scored.breached.mean()) <= 0.03


def test_delivery_time_beats_median_baseline_with_90_percent_coverage(
    spark, sample_data
):
    folder = sample_data("sf0.1")
    scored = delivery_time_model(spark, folder).toPandas()
    median = np.median(query_examples(folder, "minutes", "NOT scored AND minutes > 0"))
    actual = scored.actual_minutes
    assert (actual - scored.typical_minutes).abs().mean() <= 0.87 * (
        actual - median
    ).abs().mean()
    assert 0.86 <= (actual <= scored.promise_minutes).mean() <= 0.94


@pytest.mark.parametrize(
    ("query", "model"),
    [(breach_risk_model, BreachRiskModel), (delivery_time_model, DeliveryTimeModel)],
)
def test_training_converges_before_max_iterations(
    spark, sample_data, monkeypatch, query, model
):
    fitted = []
    monkeypatch.setattr(
        model, "save", lambda self, path: fitted.append(self.pipeline.stages[-1])
    )
    query(spark, sample_data("sf0.01"))
    losses = fitted[0].summary.objectiveHistory
    assert len(losses) < fitted[0].getMaxIter() and losses[-1] == pytest.approx(
        losses[-2], rel=1e-6
    )


def test_breach_risk_scores_all_holdout_orders_in_messy_data(spark, messy_data):
    scored = to_sorted_rows(breach_risk_model(spark, messy_data))
    expected = query_examples(
        messy_data, "order_id, breached", "scored AND breached IS NOT NULL"
    )
    assert expected and [row[:2] for row in scored] == to_sorted_rows(expected)
    assert all(0 < probability < 1 for *_, probability in scored)


def write_train_test_orders(folder, test_delivery_time: str, earlier_orders: int = 30):
    """Write training orders before the split date and two mostly unseen test orders after it."""
    train_times = {"order_placed_at": parse_time("2024-06-01 09:00")}
    train_times["committed_expected_delivery_date"] = parse_time("2024-06-01 12:00")
    test_times = {
        name: timestamp.replace(day=20) for name, timestamp in train_times.items()
    }
    orders = [
        make_order(str(n), partner_id=n % 3, **train_times)
        for n in range(earlier_orders)
    ]
    orders += [
        make_order("100", partner_id=99, **test_times),
        make_order("101", **test_times),
    ]
    deliveries = {n: f"2024-06-01 1{n % 3 * 2}:{n + 10}" for n in range(earlier_orders)}
    deliveries |= {100: test_delivery_time, 101: test_delivery_time}
    shipments = [
        make_shipment(n, delivered_time=parse_time(time))
        for n, time in deliveries.items()
    ]
    return write_tables(folder, order_facts=orders * 2, shipments=shipments)


parametrize_models = pytest.mark.parametrize(
    ("query", "model", "saved_as"),
    [
        pytest.param(
            breach_risk_model, BreachRiskModel, "breach_risk", id="breach risk"
        ),
        pytest.param(
            delivery_time_model, DeliveryTimeModel, "delivery_time", id="delivery time"
        ),
    ],
)


@parametrize_models
def test_no_label_leakage_and_reloaded_model_matches(
    spark, tmp_path, query, model, saved_as
):
    on_time_source = write_train_test_orders(tmp_path / "prompt", "2024-06-20 10:00")
    scored_df = query(spark, on_time_source, folder=tmp_path)
    prediction_cols = ["order_id", *scored_df.columns[2:]]
    assert scored_df.count() == 2

    delayed_df = query(
        spark, write_train_test_orders(tmp_path / "slow", "2024-06-25 10:00")
    )
    assert_same_rows(
        delayed_df.select(prediction_cols), scored_df.select(prediction_cols)
    )

    test_df = get_placed_orders(
        open_tables(spark, on_time_source)["order_facts"].where("length(order_id) = 3")
    )
    rescored_df = model.load(tmp_path / saved_as).score(test_df)
    assert_same_rows(
        rescored_df.select(prediction_cols), scored_df.select(prediction_cols)
    )


@pytest.mark.parametrize("query", [breach_risk_model, delivery_time_model])
def test_orders_are_scored_without_training_data(spark, tmp_path, query):
    scored = to_sorted_rows(
        query(
            spark,
            write_train_test_orders(tmp_path, "2024-06-20 10:00", earlier_orders=0),
        )
    )
    assert len(scored) == 2 and all(0 < row[2] <= row[-1] < np.inf for row in scored)


def test_delay_effects_match_closed_form_ridge_solution(spark, any_data):
    observed = fetch_sql_rows(
        any_data,
        """
        SELECT DISTINCT partner_id::VARCHAR, delivery_pincode, seconds_taken, order_id, shipment_id
        FROM priority_pairs
        WHERE seconds_taken > 0 AND partner_id IS NOT NULL AND delivery_pincode IS NOT NULL
        """,
    )
    row_levels = [{("partner", row[0]), ("pincode", row[1])} for row in observed]
    counts = Counter(level for levels in row_levels for level in levels)
    design = np.array(
        [[level in levels for level in counts] for levels in row_levels], float, ndmin=2
    )
    log_durations = np.log([row[2] for row in observed] or [1])
    normal_matrix = design.T @ design + 10 * np.eye(len(counts))
    effects = np.linalg.solve(
        normal_matrix, design.T @ (log_durations - log_durations.mean())
    )
    expected = [
        (*level, counts[level], float(np.exp(e))) for level, e in zip(counts, effects)
    ]
    assert_same_rows(adjusted_delay_effects(spark, any_data), expected)


def test_ridge_fit_handles_levels_beyond_single_pass_solver_limit(spark):
    cells_df = spark.range(0, 4_200, numPartitions=2).selectExpr(
        "array(string(id)) AS levels",
        "1 + id div 2 % 3 AS weight",
        "id % 2 - 0.5D AS label",
    )
    for level, weight, effect in to_sorted_rows(
        fit_ridge_effects(cells_df, penalty=10.0)
    ):
        assert effect == pytest.approx(
            (int(level) % 2 - 0.5) * weight / (weight + 10), rel=1e-6
        )


DAILY_ORDERS_SQL = """
    SELECT delivery_city_name, order_placed_at::DATE AS day, count(DISTINCT order_id) AS orders
    FROM priority_rows
    WHERE delivery_city_name IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
"""
FORECAST_DAYS = [date(2024, 6, day) for day in range(17, 31)]


def test_forecast_covers_known_cities_and_ignores_future_orders(spark, any_data):
    daily_counts = {
        row[:2]: row[2] for row in fetch_sql_rows(any_data, DAILY_ORDERS_SQL)
    }
    cities = {city for city, day in daily_counts if day < FORECAST_DAYS[0]}
    forecast = to_sorted_rows(order_volume_forecast(spark, any_data))
    actual = [
        (city, day, daily_counts.get((city, day), 0))
        for city in cities
        for day in FORECAST_DAYS
    ]
    assert [row[:3] for row in forecast] == to_sorted_rows(actual)
    assert all(0 <= row[3] < np.inf for row in forecast)

    train_df = open_tables(spark, any_data)["order_facts"].where(
        "order_placed_at < '2024-06-17'"
    )
    train_only_forecast_df = order_volume_forecast(
        spark, {"order_facts": train_df}
    ).drop("actual_orders")
    assert_same_rows(
        train_only_forecast_df,
        [(city, day, orders) for city, day, _, orders in forecast],
    )


def test_forecast_beats_recent_city_mean_baseline(spark, sample_data):
    folder = sample_data("sf0.1")
    recent_means = Counter()
    for city, day, orders in fetch_sql_rows(folder, DAILY_ORDERS_SQL):
        recent_means[city] += (
            orders / 28 * (date(2024, 5, 20) <= day < FORECAST_DAYS[0])
        )
    rows = to_sorted_rows(order_volume_forecast(spark, folder))
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error < 0.95 * sum(
        abs(actual - recent_means[city]) for city, _, actual, _ in rows
    )


def test_forecast_fits_trend_and_weekly_seasonality_despite_outlier(spark):
    day = col("id") - 70
    base_volume = (400 + 2 * day) * when(pmod(day, 7) == 6, 0.5).otherwise(1)
    volume = F.round(base_volume * when(day == -5, 3).otherwise(1)).cast("int")
    orders_df = spark.range(84).select(
        lit("Alpha").alias("delivery_city_name"),
        lit(1).alias("flash_priority_delivery_flag"),
        date_add(lit(FORECAST_DAYS[0]), day.cast("int")).alias("order_placed_at"),
        explode(sequence(lit(1), volume)).alias("order_id"),
    )
    for *_, actual, forecast in to_sorted_rows(
        order_volume_forecast(spark, {"order_facts": orders_df})
    ):
        assert forecast == pytest.approx(actual, rel=0.02)


def make_orders_df(spark, volumes: dict[tuple[str, int], int]):
    """Build orders from counts keyed by city and day offset from the first forecast date."""
    counts_df = make_df(
        spark, "city string, day int, n int", [(*key, n) for key, n in volumes.items()]
    )
    return counts_df.select(
        col("city").alias("delivery_city_name"),
        lit(1).alias("flash_priority_delivery_flag"),
        date_add(lit(FORECAST_DAYS[0]), "day").alias("order_placed_at"),
        explode(sequence(lit(1), "n")).alias("order_id"),
    )


def test_forecast_error_is_20_percent_below_baseline_at_high_volume(spark):
    rng = np.random.default_rng(0)
    weekday_factors = [1.1, 1.05, 1, 1, 1, 0.95, 0.8]
    volumes = {
        (f"city {city}", day): int(
            rng.poisson(500 / city * weekday_factors[day % 7] * 1.002**day)
        )
        for city in range(1, 21)
        for day in range(-86, 14)
    }
    rows = to_sorted_rows(
        order_volume_forecast(spark, {"order_facts": make_orders_df(spark, volumes)})
    )
    recent_means = {
        city: np.mean([volumes[city, day] for day in range(-28, 0)])
        for city, _ in volumes
    }
    assert sum(actual for _, _, actual, _ in rows) >= 20_000
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error <= 0.8 * sum(
        abs(actual - recent_means[city]) for city, _, actual, _ in rows
    )


def test_forecast_trains_on_full_history(spark):
    def forecast_first_day(old_volume):
        volumes = {
            ("Alpha", day): old_volume if day < -140 else 100 for day in range(-210, 0)
        }
        return to_sorted_rows(
            order_volume_forecast(
                spark, {"order_facts": make_orders_df(spark, volumes)}
            )
        )[0][3]

    assert (
        forecast_first_day(100) == pytest.approx(100)
        and 101 < forecast_first_day(50) < 110
    )


def test_service_tiers_are_converged_clusters_ordered_by_duration(spark, any_data):
    profiles_sql = """
        SELECT delivery_pincode, count(*), avg(epoch(delivered_time - latest_ofd_time)) / 60,
            avg((latest_ofd_time > first_ofd_time)::INT)
        FROM (
            SELECT DISTINCT delivery_pincode, shipment_id, first_ofd_time, latest_ofd_time,
                delivered_time
            FROM order_facts JOIN shipments USING (reference_id)
        )
        WHERE delivered_time > latest_ofd_time AND COLUMNS(*) IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 5
    """
    rows = to_sorted_rows(pincode_service_clusters(spark, any_data))
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(any_data, profiles_sql))
    if not rows:
        return
    clusters = pd.DataFrame(
        [row[2:] for row in rows], columns=["minutes", "share", "tier"]
    )
    points = clusters[["minutes", "share"]].apply(
        lambda v: (v - v.mean()) / v.std(ddof=0)
    )
    centroids = points.groupby(clusters.tier).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.minutes.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == clusters.tier).all()
    assert distances.min(axis=1).sum() <= 0.5 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    ("minutes", "tiers"), [([5.0, 5.0], [1, 1]), ([5.0, 5.0, 9.0, 30.0], [1, 1, 2, 3])]
)
def test_tier_count_is_capped_by_distinct_profiles(spark, minutes, tiers):
    rows = [(mean, 0.1) for mean in minutes]
    profiles_df = make_df(spark, "mean_minutes double, reattempt_share double", rows)
    assert [
        row[-1] for row in to_sorted_rows(assign_tiers(profiles_df, 4, seed=1))
    ] == tiers
