"""Delivery tasks and rider task logs.

Logs are joined to shipments through their task; a log's shipment id is only a denormalised copy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from parcelclock.functions.times import parse_timestamp, parse_utc_as_local
from parcelclock.operators.joins import JoinSkew
from parcelclock.operators.milestones import join_first_milestones
from parcelclock.sources import Lookback, Tables

# Task statuses: open ones mark a task in progress, and closing ones end a delivery attempt.
STARTED = "STARTED"
POSTPONED = "POSTPONED"
COMPLETED = "COMPLETED"
OPEN_STATUSES = ("CREATED", "ASSIGNED", STARTED, "ARRIVED")
CLOSING_STATUSES = ("UNFINISHED", POSTPONED, "CANCELLED", COMPLETED)

MILESTONES = {
    "last_mile_first_attempt_time": CLOSING_STATUSES,
    "actual_delivered_time": (COMPLETED,),
}


def is_closing() -> Column:
    """Whether a log ends a delivery attempt."""
    return col("status").isin(*CLOSING_STATUSES)


def parse_task_logs(task_logs: DataFrame) -> DataFrame:
    """Select ``task_id``, ``status`` and the local time ``logged_at`` (null if unparseable)."""
    return task_logs.select(
        "task_id", "status", parse_utc_as_local("created_on").alias("logged_at")
    )


def get_closing_logs(task_logs: DataFrame) -> DataFrame:
    """Return parsed logs that end a delivery attempt, filtering before timestamps are parsed."""
    return parse_task_logs(task_logs.filter(is_closing()))


def get_shipment_tasks(tables: Tables) -> DataFrame:
    """Return ``task_id`` and ``shipment_id`` for task rows with a non-null ``shipment_id``."""
    return (
        tables["trip_tasks"]
        .filter(isnotnull("shipment_id"))
        .select("task_id", "shipment_id")
    )


def shipment_milestones(
    tasks: DataFrame, logs: DataFrame, how: str = "left", heat: JoinSkew = JoinSkew()
) -> DataFrame:
    """Return each shipment's earliest attempt and delivery times from its parsed task logs."""
    return join_first_milestones(
        tasks,
        logs,
        MILESTONES,
        on="task_id",
        by="shipment_id",
        time="logged_at",
        how=how,
        heat=heat,
    )


def recent_milestones(
    tables: Tables, window: Lookback, heat: JoinSkew = JoinSkew()
) -> DataFrame:
    """Return report milestones from tasks and logs whose raw UTC ``created_on`` is in the window.

    A log's partition date must also be in the window; a task's may be earlier.
    """
    in_window = window.covers_text("created_on")
    tasks = window.filed(tables["trip_tasks"]).filter(
        in_window & isnotnull(parse_timestamp("created_on"))
    )
    logs = tables["task_logs"].filter(in_window & window.covers("dt"))
    return shipment_milestones(tasks, get_closing_logs(logs), heat=heat)
