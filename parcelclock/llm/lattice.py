"""Find near-duplicate embeddings with E8 lattice LSH, verified by cosine similarity.

Each hash table randomly projects a unit vector onto a few groups of eight coordinates and quantizes
each group to the nearest point of E8, the densest lattice in eight dimensions (Jégou et al., 2008).
Together, these points identify the vector's cell. The neighbouring cells with the nearest boundaries
are searched too (multi-probe LSH).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
)

from parcelclock.llm import tiles
from parcelclock.llm.arrays import (
    combine_hashes,
    get_tile_side_indices,
    label_connected_components,
)
from parcelclock.llm.spread import repartition_small_input
from parcelclock.paths import materialize, workspace

_VECTOR_BATCH_SIZE = 128

# Measured on random vectors with the default tables: the false positive rate for unrelated pairs and
# the per-table recall at the cosine threshold. Each extra lattice divides the false positive rate by
# _STRANGERS_PER_LATTICE and multiplies the recall by _FOUND_PER_LATTICE.
_STRANGERS_MET, _FOUND_PER_TABLE = 1e-5, 0.59
_STRANGERS_PER_LATTICE = 30
_FOUND_PER_LATTICE = 0.8
_MISS_PROBABILITY = 5e-5


@dataclass(frozen=True)
class LatticeHash:
    """Similarity threshold and LSH parameters for near-duplicate search.

    Attributes:
        cosine: Minimum cosine similarity for two vectors to be linked.
        tables: Number of independent hash tables. More tables improve recall.
        lattices: Number of eight-coordinate groups per table. More lattices reduce false positives.
        probes: Number of neighbouring cells probed per vector in each table.
        width: Lattice scale, as a multiple of the maximum distance between linked unit vectors.
        block_vectors: Approximate number of vectors on each side of a comparison task.
    """

    cosine: float = 0.98
    tables: int = 12
    lattices: int = 4
    probes: int = 4
    width: float = 13.0
    block_vectors: int = 1000
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.cosine < 1:
            raise ValueError(
                f"the least cosine must lie between 0 and 1, not at {self.cosine}"
            )

    @classmethod
    def sized_for(cls, num_rows: int, cosine: float = 0.98) -> "LatticeHash":
        """Choose parameters for ``num_rows`` vectors, targeting at most one or two false positives each.

        About one in 20,000 pairs exactly at the cosine threshold is missed (one in 10,000 with billions
        of rows), and fewer above it. The parameters change above 100,000 rows and at each further
        30-fold increase, so which pairs are missed depends on the input size.
        """
        extra_lattices = max(
            math.ceil(
                math.log(max(num_rows, 1) * _STRANGERS_MET, _STRANGERS_PER_LATTICE)
            ),
            0,
        )
        recall_per_table = _FOUND_PER_TABLE * _FOUND_PER_LATTICE**extra_lattices
        num_tables = math.ceil(
            math.log(_MISS_PROBABILITY) / math.log(1 - recall_per_table)
        )
        return cls(
            cosine,
            num_tables,
            cls.lattices + extra_lattices,
            cls.probes + extra_lattices,
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, method: LatticeHash | None = None
) -> DataFrame:
    """Group near-duplicate rows (``vec_id``, ``embedding``, ``label``) by cosine similarity.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows directly linked to
    it), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). Only vectors with the same label and length are compared, in double precision. A row has no
    links if its label is null, or if its vector is null, empty, zero or contains a null or non-finite
    value. Duplicate rows link to each other. A null id is kept only if its group has no other id.
    """
    method = method or LatticeHash.sized_for(vectors.count())
    with workspace(vectors.sparkSession) as store:
        hashed_df = repartition_small_input(_prepare_vectors(vectors)).mapInArrow(
            partial(_hash_vectors, method=method),
            "vec_id long, vector array<double>, scope binary, digest binary, cells array<long>",
        )
        nodes_df = store(hashed_df.withColumn("node", monotonically_increasing_id()))
        distinct_df = store(_deduplicate_vectors(nodes_df))
        bucket_members_df = distinct_df.select(
            "node", posexplode("cells").alias("place", "bucket")
        ).withColumns(
            {"weight": lit(1), "resident": col("place") % (method.probes + 1) == 0}
        )
        shared_buckets_df = store(tiles.find_shared_buckets(bucket_members_df))
        blocks_df = store(
            tiles.assign_blocks(
                tiles.assign_families(shared_buckets_df), method.block_vectors
            )
        )
        edges_df = store(
            tiles.assign_tiles(shared_buckets_df, blocks_df)
            .join(distinct_df.select("node", "vector", "scope", "copies"), "node")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _verify_tile_candidates(tile, method.cosine),
                "a long, b long, links long",
            )
        )
        link_counts_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        components_df = tiles.compute_component_ids(
            distinct_df, edges_df.select("a", "b"), store
        ).join(link_counts_df, "node")
        component_id = coalesce("component_id", "vec_id")
        result_df = tiles.join_class_labels(
            nodes_df.select("vec_id", "digest", "node"), distinct_df, components_df
        ).select(
            "vec_id",
            expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(result_df, "near-duplicate-vectors")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Build ``vector`` (empty for invalid rows) and ``scope``, a blocking key of vector length and label."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda x: x != 0)
    scope = concat_ws(":", size(vector), col("label").cast("string"))
    return vectors.select(
        col("vec_id").cast("long"),
        when(is_valid, vector).otherwise(array()).alias("vector"),
        scope.cast("binary").alias("scope"),
    )


def _deduplicate_vectors(nodes_df: DataFrame) -> DataFrame:
    """Collapse rows with the same label and vector into one node, so duplicates cannot skew a bucket."""
    return (
        nodes_df.filter("size(vector) > 0")
        .groupBy("digest")
        .agg(
            min_by(struct("node", "vector", "scope", "cells"), "node").alias("one"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .select("digest", "first_id", "copies", "one.*")
    )


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row of eight coordinates (Conway and Sloane, 1982).

    E8 is the union of the integer points with an even sum and the same points shifted by one half.
    """
    integer_points = _round_to_even_sum(points)
    half_integer_points = _round_to_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer_points) ** 2).sum(-1) <= (
        (points - half_integer_points) ** 2
    ).sum(-1)
    return np.where(integer_is_nearer[..., None], integer_points, half_integer_points)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(-1)[..., None]
    is_odd = rounded.sum(-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & is_odd) * np.where(error < 0, -1, 1)


def e8_neighbours() -> np.ndarray:
    """Return the 240 offsets from a lattice point to the points with adjacent Voronoi cells."""
    offsets = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return offsets[((offsets**2).sum(1) == 2) & (offsets.sum(1) % 2 == 0)]


class LatticeTables:
    """LSH tables for vectors of a fixed dimension."""

    def __init__(self, dimensions: int, method: LatticeHash):
        rng = np.random.default_rng([method.seed, dimensions])
        shape = (method.tables, method.lattices, 8)
        scale = method.width * np.sqrt(2 - 2 * method.cosine)
        self._projection = rng.standard_normal((dimensions, np.prod(shape))) / scale
        self._shift = rng.uniform(0, 2, shape)
        self._steps = e8_neighbours()
        self._probes = method.probes
        # A cell's hash is linear in its coordinates, so each neighbour offset adds a constant.
        self._factors = rng.integers(-(2**63), 2**63, shape)
        self._step_names = self._factors @ (2 * self._steps.T).astype(np.int64)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the home cell's hash followed by the probed cells' hashes, per unit vector and table."""
        num_tables = len(self._shift)
        points = (unit_vectors @ self._projection).reshape(
            -1, *self._shift.shape
        ) + self._shift
        nearest = nearest_e8(points)
        home_hashes = ((2 * nearest).astype(np.int64) * self._factors).sum(
            (2, 3)
        ) + np.arange(num_tables)
        probe_scores = ((nearest - points).reshape(-1, 8) @ self._steps.T).reshape(
            len(unit_vectors), num_tables, -1
        )
        probe_indices = np.argpartition(probe_scores, self._probes, axis=2)[
            ..., : self._probes
        ]
        hash_offsets = self._step_names.reshape(num_tables, -1)[
            np.arange(num_tables)[:, None], probe_indices
        ]
        return np.concatenate(
            [home_hashes[..., None], home_hashes[..., None] + hash_offsets], axis=2
        ).view(np.uint64)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], method: LatticeHash
) -> Iterator[pa.RecordBatch]:
    tables_by_length: dict[int, LatticeTables] = {}
    for length, batch in _batch_by_vector_length(batches):
        digests = [None] * len(batch)
        cells = [None] * len(batch)
        if length:
            if length not in tables_by_length:
                tables_by_length[length] = LatticeTables(length, method)
            matrix, scopes = (
                _to_scaled_matrix(batch["vector"]),
                batch["scope"].to_pylist(),
            )
            digests = [
                xxhash.xxh3_128_digest(scope + row.tobytes())
                for scope, row in zip(scopes, matrix)
            ]
            cell_hashes = tables_by_length[length].cells(
                matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            )
            scope_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, scopes), np.uint64)
            cells = list(
                combine_hashes(
                    scope_hashes[:, None], cell_hashes.reshape(len(batch), -1)
                ).view(np.int64)
            )
        batch = batch.append_column("digest", pa.array(digests, pa.binary()))
        yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))


def _batch_by_vector_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.filter(lengths == length)
            for start in range(0, len(rows), _VECTOR_BATCH_SIZE):
                yield length, rows.slice(start, _VECTOR_BATCH_SIZE)


def _verify_tile_candidates(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Verify pairs by cosine; return each linked node, its component's first node and its linked row count."""
    left, right = get_tile_side_indices(tile)
    scope_ids = tile["scope"].combine_chunks().dictionary_encode().indices.to_numpy()
    vectors = tile["vector"].combine_chunks()
    adjacency = np.zeros((len(tile), len(tile)), bool)
    # A tile contains multiple scopes only if two cell hashes collide.
    for scope_id in np.intersect1d(scope_ids[left], scope_ids[right]):
        rows = left[scope_ids[left] == scope_id]
        columns = right[scope_ids[right] == scope_id]
        a = _to_scaled_matrix(vectors.take(rows))
        b = _to_scaled_matrix(vectors.take(columns))
        cosine = (
            a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        )
        adjacency[np.ix_(rows, columns)] = cosine >= min_cosine
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    link_counts = adjacency @ tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    component_roots = nodes[
        label_connected_components(len(tile), *np.nonzero(np.triu(adjacency)))
    ]
    return pa.table({"a": nodes, "b": component_roots, "links": link_counts}).filter(
        link_counts > 0
    )
