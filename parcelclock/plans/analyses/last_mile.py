"""Analyses of delivery attempts, trips and task lifecycles from rider logs.

A stuck task can account for a large share of the logs, so no query here shuffles all of such a
task's logs to one partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    least,
    struct,
    when,
)

from parcelclock.entities.orders import priority_orders, with_deadline
from parcelclock.entities.shipments import join_distinct_orders_and_shipments
from parcelclock.entities.tasks import (
    CLOSING_STATUSES,
    COMPLETED,
    STARTED,
    get_closing_logs,
    is_closing,
    get_shipment_tasks,
    parse_task_logs,
)
from parcelclock.functions.flags import null_safe_isin, first_matching_label
from parcelclock.functions.times import (
    HOUR_SECONDS,
    exact_seconds_between,
    seconds_between,
)
from parcelclock.operators.joins import lookup_join
from parcelclock.operators.milestones import get_first_milestone_times
from parcelclock.operators.skew import find_hot_keys
from parcelclock.operators.timelines import as_of_join, pair_consecutive_events
from parcelclock.operators.unions import union_all
from parcelclock.paths import materialize
from parcelclock.sources import Source, open_tables


def delivery_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's attempt count, first attempt outcome and successful attempt number.

    The successful attempt's number is the count of attempts up to it, which avoids a sort.
    """
    tables = open_tables(spark, source)
    closed_tasks = _get_closed_tasks(tables["task_logs"])
    attempts = lookup_join(
        get_shipment_tasks(tables).distinct(), closed_tasks, "task_id", "inner"
    )
    completed_attempts = attempts.filter("attempt.completed")
    first_successes = completed_attempts.groupBy("shipment_id").agg(
        F.min("attempt").alias("success")
    )
    first_attempt = F.min("attempt")
    return (
        lookup_join(attempts, first_successes, "shipment_id", unique=True)
        .groupBy("shipment_id")
        .agg(
            count("*").alias("attempts"),
            first_attempt.closed_at.alias("first_attempt_time"),
            first_attempt.outcome.alias("first_outcome"),
            F.sum(when(col("attempt") <= col("success"), 1)).alias(
                "delivered_on_attempt"
            ),
        )
    )


def _get_closed_tasks(task_logs: DataFrame) -> DataFrame:
    """Return an ``attempt`` struct per closed task: first close time, outcome and completed flag."""
    statuses = sorted(CLOSING_STATUSES)
    closing_times = get_first_milestone_times(
        get_closing_logs(task_logs), "task_id", "logged_at", {s: [s] for s in statuses}
    )
    closed_at = least(*statuses)
    attempt = struct(
        closed_at.alias("closed_at"),
        "task_id",
        first_matching_label(
            {status: col(status) == closed_at for status in statuses}
        ).alias("outcome"),
        isnotnull(COMPLETED).alias("completed"),
    )
    return closing_times.select("task_id", attempt.alias("attempt"))


def task_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency of each task status transition and the mean wait before it."""
    logs = parse_task_logs(
        open_tables(spark, source)["task_logs"].filter(isnotnull("status"))
    )
    from_status_total = F.sum("moves").over(Window.partitionBy("from_status"))
    return (
        pair_consecutive_events(
            logs, "task_id", "logged_at", summarise=_count_status_transitions
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("moves").alias("moves"),
            F.sum("tasks").alias("tasks"),
            (F.sum("seconds") / F.sum("moves")).alias("mean_seconds"),
        )
        .withColumn("from_share", col("moves") / from_status_total)
    )


def _count_status_transitions(pairs: DataFrame) -> DataFrame:
    wait_seconds = exact_seconds_between("earlier.logged_at", "later.logged_at").cast(
        "double"
    )
    return pairs.groupBy(
        col("earlier.status").alias("from_status"),
        col("later.status").alias("to_status"),
    ).agg(
        count("*").alias("moves"),
        count_distinct("task_id").alias("tasks"),
        F.sum(wait_seconds).alias("seconds"),
    )


def trip_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each rider trip: load, completed deliveries, start and end times, and throughput."""
    tables = open_tables(spark, source)
    status = col("status")

    def logged_at_if(condition: Column) -> Column:
        return when(condition, col("logged_at"))

    task_times = (
        parse_task_logs(
            tables["task_logs"].filter(status.isin(STARTED, *CLOSING_STATUSES))
        )
        .groupBy("task_id")
        .agg(
            F.min(logged_at_if(status == COMPLETED)).alias("completed_at"),
            F.min(logged_at_if(status == STARTED)).alias("started_at"),
            F.max(logged_at_if(is_closing())).alias("ended_at"),
        )
    )
    tasks = tables["trip_tasks"].filter(isnotnull("trip_id"))
    shipment_counts = tasks.groupBy("trip_id").agg(
        count_distinct("shipment_id").alias("shipments")
    )
    hours = seconds_between("started_at", "ended_at") / HOUR_SECONDS
    return (
        lookup_join(
            tasks.select("trip_id", "task_id").distinct(),
            task_times,
            "task_id",
            unique=True,
        )
        .groupBy("trip_id")
        .agg(
            count("*").alias("tasks"),
            count("completed_at").alias("completed_tasks"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
        .join(shipment_counts, "trip_id")
        .select(
            "trip_id", "tasks", "shipments", "completed_tasks", "started_at", "ended_at"
        )
        .withColumn(
            "completed_per_hour", when(hours > 0, col("completed_tasks") / hours)
        )
    )


def status_at_deadline(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest rider log status of each priority order shipment as of its deadline."""
    tables = open_tables(spark, source)
    orders = with_deadline(priority_orders(tables)).filter(isnotnull("deadline"))
    shipment_deadlines = join_distinct_orders_and_shipments(
        orders.select("reference_id", "order_id", "deadline"),
        tables["shipments"].select("reference_id", "shipment_id"),
    ).drop("reference_id")
    logs = parse_task_logs(tables["task_logs"].filter(isnotnull("status")))
    latest_event = F.max("event")
    return (
        _get_logs_as_of_deadlines(shipment_deadlines, get_shipment_tasks(tables), logs)
        .groupBy("order_id", "shipment_id", "deadline")
        .agg(
            latest_event.status.alias("last_status"),
            latest_event.logged_at.alias("status_time"),
        )
    )


def _get_logs_as_of_deadlines(
    shipment_deadlines: DataFrame, tasks: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return candidate ``event`` rows per deadline, including the shipment's latest as of then.

    There are fewer deadlines than logs, so deadlines are joined to the shipment's tasks and matched
    by task. A shipment with very many tasks would fan out its deadlines, so its logs are mapped to
    the shipment and matched at that level instead.
    """

    def join_as_of_deadline(
        deadlines: DataFrame, events: DataFrame, key: str
    ) -> DataFrame:
        probes = materialize(deadlines, "deadlines")
        return as_of_join(probes, events, on=key, at="deadline", time="logged_at")

    hot_shipment_ids = find_hot_keys(tasks, "shipment_id")
    is_hot = null_safe_isin("shipment_id", hot_shipment_ids)
    tasks = tasks.distinct()
    task_deadlines = lookup_join(
        shipment_deadlines.filter(~is_hot), tasks.filter(~is_hot), "shipment_id"
    )
    matched_dfs = [join_as_of_deadline(task_deadlines, logs, "task_id")]
    if hot_shipment_ids:
        shipment_logs = lookup_join(
            logs, tasks.filter(is_hot), "task_id", "inner"
        ).drop("task_id")
        matched_dfs.append(
            join_as_of_deadline(
                shipment_deadlines.filter(is_hot), shipment_logs, "shipment_id"
            )
        )
    return union_all(matched_dfs)
