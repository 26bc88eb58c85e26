"""2D dominance counting: count the points to the lower right of each point without a pairwise join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, to_json, xxhash64

from parcelclock.paths import materialize

_POINTS_PER_TASK = 500_000


def count_dominated(points: DataFrame, key: str, slice_width: int) -> DataFrame:
    """Add ``dominated``, the total ``weight`` of same-key points with larger ``x`` and smaller ``y``.

    Coordinates and weights must be non-null integers. Both axes are bucketed into slices, and each
    count is the sum of three parts: points in the same x slice, points in later x slices and the same
    y slice, and fully dominated grid cells. For any key, a task therefore needs at most one slice or
    one row per cell. The points are materialized because they are read once per part.
    """
    slice_cols = {f"_{axis}_slice": expr(f"{axis} div {slice_width}") for axis in "xy"}
    bucketed = materialize(points.withColumns(slice_cols), "points")
    num_tasks = max(
        bucketed.count() // _POINTS_PER_TASK,
        points.sparkSession.sparkContext.defaultParallelism,
    )
    count_specs = {
        "_in_column": ([key, "_x_slice"], "x", "y"),
        "_in_row": ([key, "_y_slice"], "_x_slice", "y"),
        "_beyond": ([key], "_x_slice", "_y_slice"),
    }
    result = bucketed
    for count_col, (group_cols, x_col, y_col) in count_specs.items():
        weights = bucketed.groupBy(*group_cols, x_col, y_col).agg(
            F.sum("weight").alias(count_col)
        )
        task_rows = weights.withColumns(
            {
                "_group": to_json(struct(*group_cols)),
                "_task": pmod(xxhash64(*group_cols), lit(num_tasks)),
            }
        )
        counts = task_rows.groupBy("_task").applyInArrow(
            _make_dominance_counter(x_col, y_col, count_col), weights.schema
        )
        result = result.join(counts, [*group_cols, x_col, y_col])
    return result.select(*points.columns, sum(map(col, count_specs)).alias("dominated"))


def _make_dominance_counter(
    x_col: str, y_col: str, count_col: str
) -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function that replaces ``count_col`` weights with dominance counts.

    The function is nested so it is pickled by value and executors do not need this package.
    """

    def compute_counts(points: pa.Table) -> pa.Table:
        # In this sort order, a point dominates the preceding points with a smaller rank. Earlier
        # groups get larger ranks so that points are never counted across groups.
        points = points.sort_by(
            [("_group", "ascending"), (x_col, "descending"), (y_col, "descending")]
        )
        group_ids = (
            points["_group"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        y_rank = np.unique(points[y_col].to_numpy(), return_inverse=True)[1]
        rank = np.unique(
            y_rank - group_ids.astype(np.int64) * len(points), return_inverse=True
        )[1]
        weight = points[count_col].to_numpy()
        total = np.zeros(len(points), np.int64)
        # The smaller of two ranks has a 0 at their most significant differing bit.
        for bit in range(int(rank.max()).bit_length()):
            order = np.argsort(rank >> (bit + 1), kind="stable")
            high_bits = rank[order] >> (bit + 1)
            is_set = (rank[order] >> bit) & 1
            prefix_sum = np.concatenate([[0], np.cumsum(weight[order] * (1 - is_set))])
            total[order] += is_set * (
                prefix_sum[:-1] - prefix_sum[np.searchsorted(high_bits, high_bits)]
            )
        return points.drop_columns(["_group", "_task", count_col]).append_column(
            count_col, [total]
        )

    return compute_counts
