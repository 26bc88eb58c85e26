"""Earliest milestone timestamps from an event log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, when

from parcelclock.operators.joins import JoinSkew, lookup_join

Milestones = Mapping[str, Sequence[str]]


def get_first_milestone_times(
    events: DataFrame,
    key: str,
    time: str,
    milestones: Milestones,
    status: str = "status",
) -> DataFrame:
    """Return the earliest time of each milestone for every key with a timestamped event.

    ``milestones`` maps each output column to the statuses that reach it. Events are partially
    aggregated before the shuffle, so a key with millions of them costs one row per input partition.
    """
    milestone_aggs = (
        F.min(when(col(status).isin(*statuses), col(time))).alias(name)
        for name, statuses in milestones.items()
    )
    has_timestamp = bool_or(isnotnull(time)).alias("_timed")
    return (
        events.groupBy(key)
        .agg(has_timestamp, *milestone_aggs)
        .filter("_timed")
        .drop("_timed")
    )


def join_first_milestones(
    entities: DataFrame,
    events: DataFrame,
    milestones: Milestones,
    *,
    on: str,
    by: str,
    time: str,
    how: str = "left",
    heat: JoinSkew = JoinSkew(),
) -> DataFrame:
    """Join entities to their events and return the earliest time of each milestone per ``by``.

    With ``how="inner"``, entities without a timestamped event are dropped.
    """
    milestone_times = get_first_milestone_times(events, on, time, milestones)
    joined_df = lookup_join(
        entities.select(by, on), milestone_times, on, how, unique=True, heat=heat
    )
    return earliest_per_key(joined_df, by, list(milestones))


def earliest_per_key(rows: DataFrame, key: str, times: Sequence[str]) -> DataFrame:
    """Return one row per key, with the earliest value of each time column."""
    return rows.groupBy(key).agg(*(F.min(name).alias(name) for name in times))
