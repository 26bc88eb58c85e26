"""Delivery deadlines and SLA adherence and breach flags."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, hour, when

from parcelclock.functions import ColumnOrName, to_column
from parcelclock.functions.flags import flag
from parcelclock.functions.times import day_of


def end_of_day(timestamp: ColumnOrName) -> Column:
    """Return 23:59:59 on the timestamp's date."""
    return day_of(timestamp).cast("timestamp_ntz") + expr(
        "INTERVAL '23:59:59' HOUR TO SECOND"
    )


def end_of_day_deadline(
    promised: ColumnOrName, fallback: ColumnOrName | None = None
) -> Column:
    """Return the deadline for a promised time, treating hour 0 as the end of that day.

    If the promised time is null, return the end of the ``fallback`` day if given, otherwise null.
    """
    promised = to_column(promised)
    deadline = when(hour(promised) == 0, end_of_day(promised)).otherwise(promised)
    return deadline if fallback is None else coalesce(deadline, end_of_day(fallback))


def adherence_flag(deadline: ColumnOrName, delivered_at: ColumnOrName) -> Column:
    """Return 1 if delivered at or before the deadline, or 0 if late or either value is null."""
    return flag(to_column(delivered_at) <= to_column(deadline))


def breach_flag(deadline: ColumnOrName, delivered_at: ColumnOrName) -> Column:
    """Return 1 if delivered after the deadline. An undelivered order is not counted as a breach."""
    return flag(to_column(delivered_at) > to_column(deadline))
