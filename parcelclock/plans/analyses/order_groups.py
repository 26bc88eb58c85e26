"""Grouping of related orders using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    posexplode,
)

from parcelclock.operators.components import connected_components
from parcelclock.operators.joins import lookup_join
from parcelclock.sources import Source, open_tables

LINKING_COLUMNS = ("parent_order_id", "external_order_id", "reference_id")


def linked_order_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group orders that are transitively linked by a checkout, warehouse order or reference.

    Each order is connected to the minimum order ID with the same link value, so n orders sharing
    a value produce n edges rather than all pairs. Unlinked orders are excluded from the graph
    and returned as groups of one.
    """
    orders = open_tables(spark, source)["order_facts"]
    links = (
        orders.select(
            "order_id", *(col(name).cast("string") for name in LINKING_COLUMNS)
        )
        .select("order_id", posexplode(array(*LINKING_COLUMNS)).alias("kind", "value"))
        .filter(isnotnull("value"))
        .select("order_id", concat_ws(":", "kind", "value").alias("link"))
    )
    shared_links = (
        links.groupBy("link")
        .agg(F.min("order_id").alias("least"), F.max("order_id").alias("greatest"))
        .filter("least != greatest")
    )
    edges = lookup_join(links, shared_links, "link", "inner").selectExpr(
        "order_id AS a", "least AS b"
    )

    members = connected_components(edges).withColumnRenamed("node", "order_id")
    groups = members.groupBy("root").agg(
        F.min("order_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        orders.select("order_id")
        .distinct()
        .join(lookup_join(members, groups, "root", "inner"), "order_id", "left")
        .select(
            "order_id",
            coalesce("group_id", "order_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
