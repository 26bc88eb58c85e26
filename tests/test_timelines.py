"""Timeline operators match brute-force results, with and without time slicing of hot keys."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest

from parcelclock.operators.skew import HOT_KEY_ROWS
from parcelclock.operators.timelines import (
    as_of_join,
    pair_consecutive_events,
    merge_spans,
)
from parcelclock.session import settings
from tests.support.compare import assert_same_rows
from tests.support.tables import parse_time, make_df

EVENTS_SCHEMA = "k int, time timestamp_ntz, status string"


@pytest.fixture(
    params=[1_000_000, 100, 1], ids=["no hot key", "one hot key", "all keys hot"]
)
def any_heat(spark, request):
    with settings(spark, {HOT_KEY_ROWS: str(request.param)}):
        yield


def generate_events(seed: int, count: int) -> list[tuple]:
    """Generate (key, time, status) rows with nulls, duplicates, ties and slice-boundary times."""
    choice = random.Random(seed).choice
    offsets = [
        day * 86_400 + s
        for day in (0, 2, 9)
        for s in (0, 0.5, 299.999, 300, 301, 4_000)
    ]
    timestamps = [
        None,
        *(parse_time("1969-12-31") + timedelta(seconds=s) for s in offsets),
    ]
    keys = [None, 1, 1, 1, 1, 2, 3, 4, 4 + seed]
    return [(choice(keys), choice(timestamps), choice("abc")) for _ in range(count)]


def test_pair_consecutive_events(spark, any_heat):
    events = generate_events(1, 300)
    valid_events = sorted({event for event in events if None not in event})
    expected = [
        (*earlier, *later[1:])
        for earlier, later in pairwise(valid_events)
        if earlier[0] == later[0]
    ]
    pairs_df = pair_consecutive_events(
        make_df(spark, EVENTS_SCHEMA, events), "k", "time"
    )
    assert_same_rows(pairs_df.select("k", "earlier.*", "later.*"), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, any_heat, forward):
    events = generate_events(1, 40)
    probes = generate_events(2, 300)

    def find_as_of_match(key, timestamp):
        if key is None or timestamp is None:
            return None, None
        candidates = [(time, status) for k, time, status in events if k == key and time]
        if forward:
            return min(
                (event for event in candidates if event[0] >= timestamp),
                default=(None, None),
            )
        return max(
            (event for event in candidates if event[0] <= timestamp),
            default=(None, None),
        )

    joined_df = as_of_join(
        make_df(spark, "k int, due timestamp_ntz, note string", probes),
        make_df(spark, EVENTS_SCHEMA, events),
        on="k",
        at="due",
        time="time",
        forward=forward,
    )
    expected = [(*probe, *find_as_of_match(*probe[:2])) for probe in probes]
    assert_same_rows(joined_df.select("k", "due", "note", "event.*"), expected)


def test_merges_spans_only_within_max_gap(spark):
    def make_span(key, start, end, count):
        return (
            key,
            parse_time(f"2024-06-01 {start}"),
            parse_time(f"2024-06-01 {end}"),
            count,
        )

    spans = [
        make_span(1, "08:00", "12:00", 1),
        make_span(1, "09:00", "09:05", 2),
        make_span(1, "12:30", "12:30", 4),
        make_span(1, "13:00:00.000001", "13:10", 8),
        make_span(2, "12:40", "12:40", 16),
    ]
    spans_df = make_df(
        spark, "k int, start timestamp_ntz, end timestamp_ntz, n bigint", spans
    )
    assert_same_rows(
        merge_spans(spans_df, "k", "start", "end", 1_800, ["n"]),
        [make_span(1, "08:00", "12:30", 7), *spans[3:]],
    )
