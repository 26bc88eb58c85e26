"""Co-locate hash bucket members for comparison without materializing candidate pairs.

A node's *family* is the smallest node it shares any bucket with, so near-duplicates usually belong
to the same family. Each family is split into *blocks* of bounded weight, and a *tile* is a pair of
blocks. A node is assigned to the tile that pairs its block with another if it shares a bucket with a
member of that block's family. Any two nodes in a bucket are therefore compared in exactly one tile,
regardless of how many buckets they share. No task holds more than two blocks, and a node's content
is shuffled once per neighbouring block rather than once per bucket or candidate pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from parcelclock.llm.spread import salted_join, with_group_aggregates
from parcelclock.operators.components import connected_components
from parcelclock.paths import Store


def find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return (``bucket``, ``node``, ``weight``) rows for buckets with a resident and another node.

    Members that are not ``resident`` only probe the bucket. ``first`` is the bucket's smallest node.
    """
    return with_group_aggregates(
        members,
        "bucket",
        salt_by="node",
        having="first < last AND inhabited",
        first=(F.min, "node"),
        last=(F.max, "node"),
        inhabited=(F.max, "resident"),
    ).select("bucket", "node", "weight", "first")


def assign_families(shared_buckets: DataFrame) -> DataFrame:
    """Return each ``node`` in the shared buckets with its ``weight`` and ``family``."""
    return shared_buckets.groupBy("node", "weight").agg(F.min("first").alias("family"))


def assign_blocks(families: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each family, adding its block count (``blocks``) and each node's ``block``."""
    with_totals = with_group_aggregates(
        families, "family", salt_by="node", total=(F.sum, "weight")
    )
    num_blocks = ceil(col("total") / block_weight)
    block_id = pmod(xxhash64("node"), num_blocks)
    return with_totals.select(
        *families.columns, num_blocks.alias("blocks"), block_id.alias("block")
    )


def assign_tiles(shared_buckets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return tile assignments as (``node``, ``tile``, ``left``, ``right``) rows.

    Each tile compares its left nodes with its right nodes. A negative family ID marks a family that
    is already known to be connected, so it is not compared with itself.
    """
    members = shared_buckets.select("bucket", "node").join(blocks, "node")
    bucket_families = members.selectExpr(
        "bucket", "family AS other", "blocks AS other_blocks"
    ).distinct()
    assignments = (
        members.join(bucket_families, "bucket")
        .filter("family != other OR family >= 0")
        .select("node", "family", "block", "other", "other_blocks")
        .distinct()
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
    )
    own_key = struct("family", "block")
    other_key = struct(col("other").alias("family"), col("other_block").alias("block"))
    return assignments.select(
        "node",
        struct(
            least(own_key, other_key).alias("a"),
            greatest(own_key, other_key).alias("b"),
        ).alias("tile"),
        (own_key <= other_key).alias("left"),
        (own_key >= other_key).alias("right"),
    )


def compute_component_ids(
    classes: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    """Label each ``node`` in the edges with ``component_id``, its component's minimum ``first_id``."""
    roots = store(
        connected_components(edges).join(classes.select("node", "first_id"), "node")
    )
    labelled = with_group_aggregates(
        roots, "root", salt_by="node", component_id=(F.min, "first_id")
    )
    return labelled.select("node", "component_id")


def join_class_labels(
    df: DataFrame, classes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Left-join each class's ``copies``, ``component_id`` and other labels to ``df`` on ``digest``.

    The added columns are null for rows with no exact duplicate and no edge to another class.
    """
    class_labels = (
        classes.select("digest", "node", "first_id", "copies")
        .join(labels.withColumn("linked", lit(True)), "node", "left")
        .filter("copies > 1 OR linked")
        .withColumn("component_id", coalesce("component_id", "first_id"))
        .drop("node", "first_id", "linked")
    )
    return salted_join(df, class_labels, "digest", salt_by="node", how="left")
