"""Analysis of whether warehouses pick priority orders first."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from parcelclock.entities.orders import is_priority
from parcelclock.functions.flags import flag
from parcelclock.functions.times import HOUR_SECONDS, to_microseconds
from parcelclock.operators.dominance import count_dominated
from parcelclock.operators.joins import lookup_join
from parcelclock.sources import Source, Tables, open_tables


def picker_queue_overtakes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the picks queued ahead of each priority pick and the standard picks that overtook it.

    ``waiting_ahead`` counts the partner's picks that were created earlier and were still unassigned.
    ``overtaken_by`` counts its standard picks created later but assigned earlier. Ties are excluded.
    """
    created_us = to_microseconds("created_at")
    assigned_us = to_microseconds("assigned_at")
    is_priority_pick = col("priority") == 1

    def make_point(
        measure: str,
        x: Column,
        y: Column,
        weight: Column | int,
        is_query: Column | bool,
    ) -> Column:
        queue = struct("partner_id", lit(measure).alias("measure"))
        fields = {
            "queue": queue,
            "x": x,
            "y": y,
            "weight": lit(weight),
            "asks": lit(is_query),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    # Negating the timestamps makes waiting_ahead a dominance count too: a pick that is still
    # waiting at the query time has a greater x and a smaller y than the query point.
    point_structs = array(
        make_point(
            "overtaken_by",
            created_us,
            assigned_us,
            1 - col("priority"),
            is_priority_pick,
        ),
        make_point("waiting_ahead", -created_us, -assigned_us, 1, False),
        make_point("waiting_ahead", -created_us, -created_us, 0, is_priority_pick),
    )
    points = _get_valid_picks(open_tables(spark, source)).select(
        "*", inline(point_structs)
    )
    counts = count_dominated(
        points.filter("asks OR weight > 0"), "queue", HOUR_SECONDS * 10**6
    )
    measures = (
        F.max(when(col("queue.measure") == name, col("dominated"))).alias(name)
        for name in ("waiting_ahead", "overtaken_by")
    )
    group_cols = ["partner_id", "external_order_id", "created_at", "assigned_at"]
    return counts.filter("asks").groupBy(group_cols).agg(*measures)


def _get_valid_picks(tables: Tables) -> DataFrame:
    """Return one row per warehouse order and partner, excluding missing or out-of-order timestamps."""
    pick_times = (
        tables["warehouse_orders"]
        .groupBy("external_order_id")
        .agg(
            F.min("min_task_created_time").alias("created_at"),
            F.min("min_task_assigned_time").alias("assigned_at"),
        )
        .filter("assigned_at >= created_at")
    )
    partner_orders = (
        tables["order_facts"]
        .filter(isnotnull("partner_id"))
        .groupBy("external_order_id", "partner_id")
        .agg(F.max(flag(is_priority())).alias("priority"))
    )
    return lookup_join(
        partner_orders, pick_times, "external_order_id", "inner", unique=True
    )
