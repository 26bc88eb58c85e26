"""Near-duplicate detection with circulant MinHash, verified against the full shingle sets.

C-MinHash (Li and Li, 2022) needs only two permutations. The first removes any structure in the
shingles. The second is circularly shifted by one position per signature coordinate, so a shingle's
values for all coordinates form one contiguous slice of a lookup table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
)

from parcelclock.llm import tiles
from parcelclock.llm.arrays import (
    combine_hashes,
    splitmix64,
    get_tile_side_indices,
    label_connected_components,
    slice_text_batches,
    tokenize_words,
)
from parcelclock.llm.documents import row_key, text_or_empty
from parcelclock.llm.spread import repartition_small_input
from parcelclock.paths import Store, materialize, workspace

_TABLE_BITS = 21
_SLICE_BYTES = 1_000_000
_SHINGLE_BATCH_SIZE = 1024
# Fixed weight added to each document's shingle count, to bound the number of documents per block.
_DOCUMENT_WEIGHT = 500
_NUM_PIVOTS = 16


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity for two documents to match, as a percentage.
        bands, band_size: LSH banding of the signature. With the defaults, the false negative rate is
            about 1 in 17,000 for a pair at exactly 80% similarity, and 1 in 4 million at 85%.
        block_shingles: Approximate number of shingles on each side of a comparison task.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 6
    block_shingles: int = 400_000
    seed: int = 0


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Group documents into connected components by the similarity of their shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component), ``kept`` (whether the row has that id) and ``row_key``. ASCII letters are lowercased. A text
    shorter than a shingle yields one shingle; a null or blank text yields none and matches nothing.
    Long texts are not truncated. Rows that share an id are compared by their own text, and duplicate rows
    get the same result. A null id matches like any other, but is kept only if its component has no other id.
    """
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    key_type = texts.schema["row_key"].dataType.simpleString()
    with workspace(docs.sparkSession) as store:
        signatures = repartition_small_input(texts).mapInArrow(
            partial(_compute_signatures, method=method),
            f"row_key {key_type}, n_shingles long, digest binary, bands array<long>",
        )
        rows = store(signatures.withColumn("node", monotonically_increasing_id()))
        classes = store(_deduplicate_shingle_sets(rows))
        labels = tiles.compute_component_ids(
            classes, _build_edges(classes, texts, method, store), store
        )
        labelled = tiles.join_class_labels(rows.drop("bands"), classes, labels)
        component_id = coalesce("component_id", "row_key.doc_id")
        result = labelled.select(
            "row_key.doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("row_key.doc_id")).alias("kept"),
            "row_key",
        )
        return materialize(result, "near-duplicates")


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Collapse identical shingle sets into one node, so that exact duplicates cannot skew a bucket."""
    return (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            min_by(struct("node", "row_key", "n_shingles", "bands"), "node").alias(
                "one"
            ),
            F.min("row_key.doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .select("digest", "first_id", "copies", "one.*")
    )


def _build_edges(
    classes: DataFrame, texts: DataFrame, method: MinHash, store: Store
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same connected components as the verified matches."""
    bucket_members = classes.select(
        "node",
        (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        lit(True).alias("resident"),
        explode("bands").alias("bucket"),
    )
    shared_buckets = store(tiles.find_shared_buckets(bucket_members))
    blocks = store(
        tiles.assign_blocks(
            tiles.assign_families(shared_buckets), method.block_shingles
        )
    )
    candidates = classes.join(blocks, "node", "semi").select("node", "row_key")
    candidate_texts = store(
        texts.join(candidates, "row_key").select("node", "text").distinct()
    )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        by_tile = assignments.join(candidate_texts, "node").groupBy("tile")
        return store(
            by_tile.applyInArrow(
                lambda tile: _verify_tile_candidates(tile, method), "a long, b long"
            )
        )

    large_families = blocks.filter("blocks > 1")
    if large_families.isEmpty():
        return verify_tiles(tiles.assign_tiles(shared_buckets, blocks))

    # Members of a large family that connect to the same pivot need not be compared with each other.
    pivot_edges = verify_tiles(_assign_blocks_with_pivots(large_families))
    pivot_labels = pivot_edges.groupBy(col("a").alias("node")).agg(
        (-1 - F.min("b")).alias("settled")
    )
    families = blocks.join(pivot_labels, "node", "left").select(
        "node", "weight", coalesce("settled", "family").alias("family")
    )
    blocks = store(tiles.assign_blocks(families, method.block_shingles))
    return pivot_edges.union(verify_tiles(tiles.assign_tiles(shared_buckets, blocks)))


def _assign_blocks_with_pivots(large_families: DataFrame) -> DataFrame:
    """Assign each block of a large family its own tile, and replicate the family's pivot nodes to each."""
    pivots = (
        large_families.groupBy(
            "family", "blocks", pmod(F.hash("node"), lit(_NUM_PIVOTS))
        )
        .agg(F.min("node").alias("node"))
        .select(
            "node", "family", explode(sequence(lit(0), col("blocks") - 1)), lit(True)
        )
    )
    assignments = large_families.select(
        "node", "family", "block", lit(False).alias("scout")
    ).union(pivots)
    return assignments.selectExpr(
        "node",
        "struct(family, block) AS tile",
        "true AS left",
        "true AS right",
        "scout",
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = tokenize_words(pc.ascii_lower(texts))
    hashes = words.hashes[words.word]
    shingles = hashes.copy()
    for step in range(1, shingle_words):
        extended = combine_hashes(shingles[:-step], hashes[step:])
        np.copyto(
            shingles[:-step], extended, where=words.text[:-step] == words.text[step:]
        )
    bounds = np.searchsorted(words.text, np.arange(len(texts) + 1)).tolist()
    shingle_sets = []
    for start, end in zip(bounds, bounds[1:]):
        ordered = np.sort(
            shingles[start : min(end, max(start + 1, end - shingle_words + 1))]
        )
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets


class CirculantHasher:
    """Computes C-MinHash signatures from two seeded permutations."""

    def __init__(self, num_hashes: int, seed: int):
        rng = np.random.default_rng(seed)
        self._key = rng.integers(2**64, dtype=np.uint64)
        table = rng.permutation(np.arange(2**_TABLE_BITS, dtype=np.int32))
        self._shifts = sliding_window_view(
            np.append(table, table[: num_hashes - 1]), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's signature: coordinate k is its minimum under the second permutation shifted by k."""
        indices = (splitmix64(shingles ^ self._key) >> (64 - _TABLE_BITS)).view(
            np.int64
        )
        min_hashes = np.full(self._shifts.shape[1], 2**_TABLE_BITS, np.int32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            values = self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], method: MinHash
) -> Iterator[pa.RecordBatch]:
    hasher = CirculantHasher(method.bands * method.band_size, method.seed)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shingle_sets = compute_shingle_sets(batch["text"], method.shingle_words)
        signatures = np.array(
            [hasher.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        band_hashes = np.tile(
            np.arange(method.bands, dtype=np.uint64), len(shingle_sets)
        )
        for coordinate in signatures.reshape(-1, method.band_size).T:
            band_hashes = combine_hashes(band_hashes, coordinate)
        offsets = np.arange(len(shingle_sets) + 1) * method.bands
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": pa.ListArray.from_arrays(offsets, band_hashes.view(np.int64)),
            }
        )


def _verify_tile_candidates(tile: pa.Table, method: MinHash) -> pa.Table:
    """Return an edge from each matched node to the first node of its component within the tile.

    Pivots (the ``scout`` column) sort first, and a tile with pivots emits only the nodes connected to one.
    """
    has_pivots = "scout" in tile.column_names
    if has_pivots:
        tile = tile.sort_by([("scout", "descending"), ("node", "ascending")])
    left, right = get_tile_side_indices(tile)
    shingle_sets = compute_shingle_sets(
        tile["text"].combine_chunks(), method.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection = _intersection_sizes(shingle_sets, left, right)
    union = sizes[left, None] + sizes[right] - intersection
    rows, columns = np.nonzero(100 * intersection >= method.percent * union)
    roots = label_connected_components(len(tile), left[rows], right[columns])
    emit_mask = (
        tile["scout"].to_numpy()[roots] if has_pivots else roots != np.arange(len(tile))
    )
    nodes = tile["node"].to_numpy()
    return pa.table({"a": nodes[emit_mask], "b": nodes[roots[emit_mask]]})


def _intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets by multiplying incidence matrices."""
    set_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    set_idx = set_idx[order][is_shared]
    shingle_idx = np.cumsum(~equals_prev[is_shared]) - 1

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, shingle_idx.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(shingle_idx, [start, start + _SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros((len(shingle_sets), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[set_idx[batch], shingle_idx[batch] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts
