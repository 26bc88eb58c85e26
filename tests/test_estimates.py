"""Test that estimates and samples stay within their stated bounds of the exact results."""

import math
from collections import Counter, defaultdict

from parcelclock.jobs.activity import approx_rolling_shipments
from parcelclock.plans.analyses.breaches import breach_audit_sample
from parcelclock.plans.audits.keys import MONITORED_KEYS, approx_hot_join_keys
from parcelclock.plans.dashboards.flow import approx_turnaround_percentiles
from parcelclock.sources import open_tables
from tests.support.compare import to_sorted_rows, fetch_sql_rows
from tests.support.tables import parse_time, make_order, make_shipment, write_tables


def test_turnaround_percentiles_are_within_one_percent_rank_error(spark, any_data):
    deliveries_sql = """
        SELECT DISTINCT delivery_city_name, seconds_taken / 60 AS minutes, order_id, shipment_id
        FROM priority_pairs WHERE seconds_taken > 0
    """
    minutes_by_group = defaultdict(list)
    for city, minutes, *_ in fetch_sql_rows(any_data, deliveries_sql):
        minutes_by_group[False, city].append(minutes)
        minutes_by_group[True, None].append(minutes)
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_rows(approx_turnaround_percentiles(spark, any_data))
    }
    assert actual.keys() == minutes_by_group.keys()
    for group, (count, *estimates) in actual.items():
        exact = sorted(minutes_by_group[group])
        assert count == len(exact) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count + 1), count)
            assert exact[min_rank - 1] <= estimate <= exact[max_rank - 1]


def test_rolling_shipment_counts_are_within_five_percent(spark, any_data):
    rolling_counts_sql = """
        SELECT day, count(*) FILTER (dt = day),
            count(DISTINCT shipment_id) FILTER (dt = day),
            count(DISTINCT shipment_id) FILTER (dt > day - 7), count(DISTINCT shipment_id)
        FROM (SELECT DISTINCT dt AS day FROM task_logs)
        JOIN task_logs ON dt BETWEEN day - 59 AND day
        GROUP BY day
    """
    exact = to_sorted_rows(fetch_sql_rows(any_data, rolling_counts_sql))
    actual = to_sorted_rows(approx_rolling_shipments(spark, any_data))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for estimates, counts in zip(actual, exact):
        for estimate, count in zip(estimates[2:], counts[2:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_incremental_rolling_shipments_match_full_run(spark, messy_data, tmp_path):
    logs_df = open_tables(spark, messy_data)["task_logs"]
    for date_filter in ("dt < '2024-06-01'", "dt >= '2024-06-01'"):
        incremental_df = approx_rolling_shipments(
            spark, {"task_logs": logs_df.filter(date_filter)}, tmp_path
        )
    assert to_sorted_rows(incremental_df) == to_sorted_rows(
        approx_rolling_shipments(spark, messy_data)
    )


def test_hot_keys_include_all_at_one_percent_and_none_below_half_percent(
    spark, any_data
):
    actual = to_sorted_rows(approx_hot_join_keys(spark, any_data))
    for table, key in MONITORED_KEYS.items():
        exact = Counter(
            row[0]
            for row in fetch_sql_rows(any_data, f"SELECT {key}::VARCHAR FROM {table}")
        )
        total = exact.total()
        hot_keys = {row[1]: row[2:] for row in actual if row[0] == f"{table}.{key}"}
        assert {
            value for value, row_count in exact.items() if row_count >= total / 100
        } <= hot_keys.keys()
        for value, (estimate, reported_total) in hot_keys.items():
            assert exact[value] >= total / 200 and reported_total == total
            assert abs(estimate - exact[value]) <= total / 400


def test_audit_sample_caps_each_city_at_twenty_and_weights_sum_to_population(
    spark, any_data
):
    breaches_sql = (
        "SELECT DISTINCT delivery_city_name, order_id FROM priority_pairs WHERE late"
    )
    population = set(fetch_sql_rows(any_data, breaches_sql))
    stratum_sizes = Counter(city for city, _ in population)
    sample = to_sorted_rows(breach_audit_sample(spark, any_data))
    sampled_keys = {row[:2] for row in sample}
    assert sampled_keys <= population and len(sampled_keys) == len(sample)
    assert Counter(city for city, _ in sampled_keys) == {
        city: min(n, 20) for city, n in stratum_sizes.items()
    }
    assert all(
        row[2:] == (n := stratum_sizes[row[0]], n / min(n, 20)) for row in sample
    )


def test_audit_sample_is_deterministic_per_seed_and_unbiased_by_duplicates(
    spark, tmp_path
):
    order_fields = {
        "committed_expected_delivery_date": parse_time("2024-06-01 12:00"),
        "reference_id": "R1",
    }
    # In each of 300 cities, order 0 has six rows and orders 1 to 3 have one each.
    orders = [
        make_order(str(order_id), delivery_city_name=f"city {city}", **order_fields)
        for city in range(300)
        for order_id in (0, 0, 0, 0, 0, 0, 1, 2, 3)
    ]
    late_shipments = [make_shipment(delivered_time=parse_time("2024-06-01 13:00"))]
    tables = open_tables(
        spark, write_tables(tmp_path, order_facts=orders, shipments=late_shipments)
    )
    repartitioned_tables = {
        name: tables[name].repartition(5) for name in ("order_facts", "shipments")
    }

    sample = to_sorted_rows(breach_audit_sample(spark, tables, size=1))
    assert sample == to_sorted_rows(
        breach_audit_sample(spark, repartitioned_tables, size=1)
    )
    assert sample != to_sorted_rows(breach_audit_sample(spark, tables, size=1, seed=43))
    sample_counts = Counter(row[1] for row in sample)
    assert all(45 <= sample_counts[order_id] <= 105 for order_id in "0123")
