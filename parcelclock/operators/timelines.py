"""Time-ordered event processing per key, without sorting a hot key in a single task.

A non-skewed key's events are sorted together, in one shuffle. A hot key's timeline is split into
time slices that are sorted independently. Only per-slice summaries are combined across slices, so
that step scales with the time range rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc_nulls_first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from parcelclock.functions.times import exact_seconds_between, period_number
from parcelclock.operators.joins import lookup_join
from parcelclock.operators.skew import Transform, transform_with_skew_split
from parcelclock.operators.unions import union_all

SLICE_SECONDS = 300


def pair_consecutive_events(
    events: DataFrame, key: str, time: str, summarise: Transform = lambda pairs: pairs
) -> DataFrame:
    """Pair each distinct event with the previous event for the same key.

    Returns the key and the structs ``earlier`` and ``later``, which hold the time and the other
    columns. Those columns break ties, in order. Events with a null key or time are ignored.

    ``summarise`` is applied separately to the pairs of non-skewed keys and of hot keys. The former
    are still partitioned by key at that point, so per-key aggregation needs no second shuffle.
    """
    fields = _get_event_fields(events, key, time)
    key_window = Window.partitionBy(key).orderBy(*fields)
    slice_window = Window.partitionBy(key, "_slice").orderBy(*fields)
    is_first = isnull(f"earlier.{time}")

    def with_previous_event(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_columns = (lag(name).over(window).alias(name) for name in fields)
        return df.withColumn("earlier", struct(*lagged_columns))

    def summarise_pairs(df: DataFrame) -> DataFrame:
        # Events with a null time sort first, and duplicate events are adjacent.
        pairs = df.select(key, "earlier", struct(*fields).alias("later"))
        return summarise(pairs.filter(~is_first & (col("earlier") != col("later"))))

    def pair_by_key(df: DataFrame) -> DataFrame:
        return summarise_pairs(with_previous_event(df, key_window))

    def pair_by_slice(df: DataFrame) -> DataFrame:
        deduplicated_df = df.filter(isnotnull(time)).distinct()
        sliced_df = deduplicated_df.withColumn(
            "_slice", period_number(time, SLICE_SECONDS)
        )
        in_slice_pairs = with_previous_event(sliced_df, slice_window).withColumn(
            "_next", lead(time).over(slice_window)
        )
        boundary_events = in_slice_pairs.filter(is_first | isnull("_next")).withColumn(
            "_opens_slice", is_first
        )
        cross_slice_pairs = with_previous_event(boundary_events, key_window).filter(
            "_opens_slice"
        )
        return summarise_pairs(union_all([in_slice_pairs, cross_slice_pairs]))

    return transform_with_skew_split(
        events.filter(isnotnull(key)), key, usual=pair_by_key, hot=pair_by_slice
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    *,
    on: str,
    at: str,
    time: str,
    forward: bool = False,
) -> DataFrame:
    """Add an ``event`` struct to each probe row with its key's latest event at or before ``at``.

    The struct holds ``time`` and the other event columns; ties resolve to the greatest struct. With
    ``forward`` it is the earliest event at or after ``at``, and ties resolve to the smallest. It is
    null if no event matches. Probes and events are unioned and sorted rather than joined pairwise,
    so the cost is linear even if a key has many of both. Both inputs are read more than once, so
    materialize any that is expensive to compute.
    """
    sort_order, nearest_agg = (
        (desc_nulls_first, F.min) if forward else (asc_nulls_first, F.max)
    )
    has_key_and_time = isnotnull(on) & isnotnull(time)
    event = when(has_key_and_time, struct(*_get_event_fields(events, on, time)))
    timeline = union_all(
        [
            events.select(on, col(time).alias(at), event.alias("event")),
            probes.withColumn("_is_probe", lit(True)),
        ]
    )

    def get_nearest_event(
        partition_by: Sequence[str], order_by: Sequence[Column], frame_end: int = 0
    ) -> Column:
        running_window = Window.rowsBetween(Window.unboundedPreceding, frame_end)
        return nearest_agg("event").over(
            running_window.partitionBy(*partition_by).orderBy(*order_by)
        )

    def match_by_key(df: DataFrame) -> DataFrame:
        events_first_order = [sort_order(at), asc_nulls_first("_is_probe")]
        matched_df = df.withColumn("event", get_nearest_event([on], events_first_order))
        return matched_df.filter("_is_probe").select(*probes.columns, "event")

    def match_by_slice(df: DataFrame) -> DataFrame:
        summary_aggs = [
            nearest_agg("event").alias("event"),
            F.max("_is_probe").alias("_is_probe"),
        ]
        timestamps_df = df.groupBy(on, at).agg(*summary_aggs)
        timestamps_df = timestamps_df.withColumn(
            "_slice", period_number(at, SLICE_SECONDS)
        )
        carryover_df = (
            timestamps_df.groupBy(on, "_slice")
            .agg(*summary_aggs)
            .withColumn(
                "_carried",
                get_nearest_event([on], [sort_order("_slice")], frame_end=-1),
            )
            .filter("_is_probe")
            .select(on, "_slice", "_carried")
        )
        join_key = struct(on, at).alias("_moment")
        matched_events = (
            timestamps_df.withColumn(
                "event", get_nearest_event([on, "_slice"], [sort_order(at)])
            )
            .filter("_is_probe")
            .join(carryover_df, [on, "_slice"])
            .select(join_key, coalesce("event", "_carried").alias("event"))
        )
        keyed_probes = df.filter("_is_probe").select(*probes.columns, join_key)
        return lookup_join(keyed_probes, matched_events, "_moment", unique=True).drop(
            "_moment"
        )

    return transform_with_skew_split(
        timeline, on, usual=match_by_key, hot=match_by_slice
    )


def merge_spans(
    spans: DataFrame,
    key: str,
    start: str,
    end: str,
    gap_seconds: int,
    sums: Sequence[str],
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart, summing ``sums``.

    An event is a zero-length span, so this also sessionizes events. Spans that start in the same
    ``gap_seconds`` time bucket always merge, so they are pre-aggregated before the shuffle.
    """
    merge_aggs = [F.min(start).alias(start), F.max(end).alias(end)]
    merge_aggs += [F.sum(name).alias(name) for name in sums]
    periods = spans.groupBy(
        key, period_number(start, gap_seconds).alias("_period")
    ).agg(*merge_aggs)

    key_window = Window.partitionBy(key).orderBy("_period")
    previous_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "_breaks", exact_seconds_between(previous_max_end, start) > gap_seconds
        )
        .withColumn("_session", count_if("_breaks").over(key_window))
        .groupBy(key, "_session")
        .agg(*merge_aggs)
        .drop("_session")
    )


def _get_event_fields(events: DataFrame, key: str, time: str) -> list[str]:
    """Return the non-key event columns in sort order, starting with the time column."""
    return [time, *(name for name in events.columns if name not in (key, time))]
