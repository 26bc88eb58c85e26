"""Tests for count, rank, percentile, component and union operators against brute-force results."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import desc

from parcelclock.operators.components import connected_components
from parcelclock.operators.counting import count_distinct_by_group
from parcelclock.operators.keys import find_heavy_hitters, compute_key_stats
from parcelclock.operators.milestones import join_first_milestones
from parcelclock.operators.percentiles import compute_exact_percentiles
from parcelclock.operators.ranking import get_latest_per_key, get_top_n_per_group
from parcelclock.operators.unions import union_with_schema
from parcelclock.session import settings
from tests.support.compare import assert_same_rows, get_physical_plan, to_sorted_rows
from tests.support.tables import make_df


def test_conditional_distinct_count_includes_value_if_any_row_matches(spark):
    rows = [
        (1, "a", False),
        (1, "a", True),
        (1, "b", None),
        (1, None, True),
        (None, None, True),
    ]
    items_df = make_df(spark, "k int, item string, found boolean", rows)
    counts_df = count_distinct_by_group(items_df, ["k"], "item", "total", green="found")
    assert to_sorted_rows(counts_df) == [(None, 0, 0), (1, 2, 1)]


def test_milestones_use_earliest_event_per_owner(spark):
    owners_df = make_df(
        spark, "owner int, k int", [(1, 10), (1, 11), (2, 20), (3, 30), (4, 40)]
    )
    events_df = make_df(
        spark,
        "k int, status string, time int",
        [
            (10, "failed", 5),
            (11, "done", 9),
            (11, "done", 7),
            (20, "open", 1),
            (30, "done", None),
        ],
    )
    milestones = {"tried": ["failed", "done"], "finished": ["done"]}

    def collect_milestones(how):
        return to_sorted_rows(
            join_first_milestones(
                owners_df,
                events_df,
                milestones,
                on="k",
                by="owner",
                time="time",
                how=how,
            )
        )

    assert collect_milestones("inner") == [(1, 5, 7), (2, None, None)]
    assert collect_milestones("left") == [
        (1, 5, 7),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "b"),
        (1, None, "z"),
        (2, None, None),
        (None, 1, "c"),
    ] * 2
    events_df = make_df(spark, "k int, time int, place string", rows).repartition(3)
    latest_df = get_latest_per_key(events_df, ["k"], ["time", "place"])
    assert to_sorted_rows(latest_df) == [(None, 1, "c"), (1, 5, "b"), (2, None, None)]
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)


def test_top_n_ranks_start_at_one(spark):
    df = make_df(spark, "k int, v int", [(1, 3), (1, 9), (1, 5), (2, 4)])
    top_df = get_top_n_per_group(df, ["k"], [desc("v")], 2, "place")
    assert to_sorted_rows(top_df) == [(1, 5, 2), (1, 9, 1), (2, 4, 1)]


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {
        "spread": [rng.randint(-5_000, 5_000) for _ in range(501)],
        "copies": [7] * 200 + [0, 9_000],
        "pair": [1, 100_000],
        None: [42],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0.0, "p50": 0.5, "p90": 0.9, "p99": 0.99, "greatest": 1.0}
    values = make_df(spark, "k string, v bigint", rows)
    expected = [
        (
            name,
            len(v),
            float(np.mean(v)),
            *np.quantile(v, list(quantiles.values())).tolist(),
        )
        for name, v in groups.items()
    ]
    assert_same_rows(compute_exact_percentiles(values, ["k"], "v", quantiles), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(8).sample(range(400), 400)
    star = list(range(1_000, 1_300))
    cycle = [2_000, 2_001, 2_002]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1]),
        (3_000, 3_000),
        (3_001, None),
        *edges[:20],
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labels = to_sorted_rows(
            connected_components(make_df(spark, "a int, b int", edges))
        )
    members = defaultdict(list)
    for node, root in labels:
        members[root].append(node)
    assert sorted(members.values()) == [sorted(chain), star, cycle]


def test_key_stats_count_nulls_separately(spark):
    keys_df = make_df(
        spark, "k string", [("a",), ("a",), ("",), (None,), (None,), (None,)]
    )
    assert to_sorted_rows(compute_key_stats(keys_df, "k")) == [(6, 3, 2, 1, 2, False)]
    assert to_sorted_rows(compute_key_stats(keys_df.limit(0), "k")) == [
        (0, 0, 0, 0, 0, True)
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    true_counts = Counter({-1: 30_000, None: 1_500, -2: 1_000, -3: 499})
    values = [*true_counts.elements(), *range(100_000 - true_counts.total())]
    random.Random(2).shuffle(values)
    keys_df = make_df(spark, "k int", [(value,) for value in values]).repartition(6)
    heavy_hitters = to_sorted_rows(find_heavy_hitters(keys_df, "k", 0.01))
    assert {key for key, _, _ in heavy_hitters} == {-1, None, -2}
    assert all(
        0 <= count - true_counts[key] <= 250 and total == 100_000
        for key, count, total in heavy_hitters
    )


def test_union_with_schema_preserves_string_ids(spark):
    old_df = make_df(spark, "id bigint, skipped int", [(7, 1), (7, 1)])
    new_df = make_df(
        spark, "code string, skipped boolean", [("AB-1", False), ("007", None)]
    )
    union_df = union_with_schema(
        "id string, skipped boolean", (old_df, {}), (new_df, {"id": "code"})
    )
    assert to_sorted_rows(union_df) == [
        ("007", None),
        ("7", True),
        ("7", True),
        ("AB-1", False),
    ]
