"""Weighted mixing of data sources, sampled in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard allocates its slots
to sources with a multinomial draw. A source's n-th slot then gets the block at index n of a pseudorandom
permutation, so blocks are sampled without replacement within an epoch. Shards derive all of this from
the seed alone, and text is shuffled only in the join that fetches it.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelclock.llm.arrays import combine_hashes, positions_in_runs, splitmix64
from parcelclock.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    to_keyed_rows,
    row_key,
)
from parcelclock.llm.spread import repartition_small_input
from parcelclock.paths import materialize

Weights = Mapping[str | None, float]

# Each source's documents are hashed into this many buckets (lanes), each with its own running total.
_LANES = 2**14
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixPlan:
    """Sampling budget and output layout for a mix.

    Attributes:
        budget: Number of words to sample, as a multiple of the total across all sources.
        most_epochs: Maximum passes over a source; any excess is redistributed to the other sources.
        block_words, shard_blocks: Words per block, and blocks per output shard.
        most_sources: Maximum number of sources allowed, since every task holds some state per source.
    """

    budget: float = 1.0
    most_epochs: int = 2
    block_words: int = 512
    shard_blocks: int = 16_384
    most_sources: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampled mix that references the input documents and fetches their text on demand.

    Attributes:
        sizes: One row per document, identified by ``row``, with its ``size`` and ``source``.
        sources: One row per source, with its ``source_size`` and ``target``.
        excerpts: The word ranges sampled for each ``shard`` and ``slot`` in an ``epoch``. Each starts at
            ``first_word`` of a ``row``, has length ``words`` and is placed at ``offset`` in the block.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    excerpts: DataFrame

    def taken(self) -> DataFrame:
        """Return each document's ``size`` and words sampled (``taken``), with its source's size and target."""
        sampled = self.excerpts.groupBy("row").agg(F.sum("words").alias("taken"))
        stats = (
            _with_source(self.sizes, self.sources)
            .join(sampled, "row", "left")
            .fillna({"taken": 0})
        )
        return stats.select(
            "row_key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with ``text`` reduced to the sampled words."""
        ranges = sort_array(collect_list(struct("first_word", "words")))
        partial_ranges = when(F.sum("words") < F.max("size"), ranges).alias("ranges")
        doc_epochs = self.excerpts.groupBy("row", "row_key", "epoch").agg(
            partial_ranges
        )
        joined = self._fetched(doc_epochs, split_if=isnotnull("ranges"))
        partial_text = concat_ws("", transform("ranges", _excerpt))
        text = when(isnull("ranges"), col("document.text")).otherwise(partial_text)
        return joined.select(
            col("document").withField("text", text).alias("row")
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return one row per training block: ``shard``, ``slot``, ``source`` and the block's ``text``."""
        excerpt = struct("shard", "slot", "offset", "first_word", "words")
        doc_excerpts = self.excerpts.groupBy("row", "row_key").agg(
            collect_list(excerpt).alias("wanted")
        )
        texts = transform("wanted", lambda x: x.withField("text", _excerpt(x)))
        parts = self._fetched(doc_excerpts, split_if=lit(True)).select(
            "row_key.source", inline(texts)
        )
        sorted_parts = sort_array(collect_list(struct("offset", "text")))
        return parts.groupBy("shard", "slot", "source").agg(
            concat_ws("\n\n", sorted_parts["text"]).alias("text")
        )

    def _fetched(self, selection: DataFrame, split_if: Column) -> DataFrame:
        docs = to_keyed_rows(self.docs, "source").withColumnRenamed("row", "document")
        words = regexp_extract_all(
            "document.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        # Wrap the split in a generator so that Spark does not re-evaluate it for every excerpt.
        words_generator = explode(array(when(split_if, words)))
        return (
            docs.dropDuplicates(["row_key"])
            .join(selection, "row_key")
            .withColumn("spaced", words_generator)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list], Weights],
    plan: MixPlan = MixPlan(),
) -> Mix:
    """Sample a mix of the documents in which each ``source`` gets its weighted share of the words.

    ``weights`` is a mapping (missing sources get weight 0) or a function that builds one from the source
    names, sorted by code point with null last. Each source meets its target to the nearest word. A null
    source is treated as a separate source. A null or blank text has no words and is never sampled, while a
    long one spans multiple blocks. Duplicate rows count as separate documents, and ids may be null. The
    result is deterministic regardless of input partitioning.
    """
    spark = docs.sparkSession
    sizes = repartition_small_input(docs.select("doc_id", "text", "source")).select(
        row_key("source").alias("row_key"),
        col("source").cast("string"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    sizes = materialize(sizes, "document-sizes")

    totals = dict(sizes.groupBy("source").sum("size").take(plan.most_sources + 1))
    if len(totals) > plan.most_sources:
        raise ValueError(
            f"there are over {plan.most_sources} sources; group them or allow more"
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    weight_map = weights(names) if callable(weights) else weights
    source_sizes = np.array([totals[name] for name in names], np.int64)
    targets = allocate_budget(
        source_sizes, np.array([weight_map.get(name, 0) for name in names], float), plan
    )
    sources = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "number": np.arange(len(names)),
            "source_size": source_sizes,
            "target": targets,
        }
    )
    sources = spark.createDataFrame(sources)

    sampler = _BlockSampler(source_sizes, np.rint(targets).astype(np.int64), plan)
    slots = spark.range(sampler.shards).mapInArrow(
        partial(_slots, sampler),
        "shard long, slot long, number long, epoch long, block long, take long",
    )
    # Force a sort-merge join: Spark estimates one slot row per shard and would otherwise broadcast them.
    excerpts = (
        _block_contents(_with_source(sizes, sources), plan)
        .join(slots.hint("merge"), ["number", "block"])
        .withColumn("words", least("words", col("take") - col("offset")))
        .filter("words > 0")
    )
    return Mix(docs, sizes, sources, excerpts)


def allocate_budget(
    sizes: np.ndarray, weights: np.ndarray, plan: MixPlan
) -> np.ndarray:
    """Split the word budget across sources by weight, redistributing any excess over the epoch limit."""
    if not np.all(weights >= 0):
        raise ValueError("a weight cannot be negative")
    limits = plan.most_epochs * sizes.astype(float)
    targets = np.zeros(len(sizes))
    is_active = weights > 0
    while is_active.any():
        remaining = plan.budget * sizes.sum() - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        if not (over_limit := targets > limits).any():
            break
        targets[over_limit], is_active[over_limit] = limits[over_limit], False
    return targets


def _with_source(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    return sizes.join(broadcast(sources), col("source").eqNullSafe(col("name"))).drop(
        "name"
    )


def _block_contents(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the document word ranges that make up each block of each source."""
    sort_key = xxhash64(lit(plan.seed), "row_key")
    bucketed = sizes.filter("size > 0").withColumn("lane", pmod(sort_key, lit(_LANES)))
    lane_sizes = bucketed.groupBy("number", "lane").agg(F.sum("size").alias("size"))

    def sum_preceding(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    lane_start = sum_preceding(Window.partitionBy("number").orderBy("lane")).alias(
        "lane_start"
    )
    offset_in_lane = sum_preceding(
        Window.partitionBy("number", "lane").orderBy(sort_key, "row_key", "row")
    )
    length = plan.block_words
    return (
        bucketed.join(
            lane_sizes.select("number", "lane", lane_start), ["number", "lane"]
        )
        .withColumn("start", col("lane_start") + offset_in_lane)
        .withColumn(
            "block",
            explode(
                expr(f"sequence(start div {length}, (start + size - 1) div {length})")
            ),
        )
        .selectExpr(
            "number",
            "block",
            "row",
            "row_key",
            "size",
            f"greatest(start - block * {length}, 0) AS offset",
            f"greatest(block * {length} - start, 0) AS first_word",
            f"least(size - first_word, {length} - offset) AS words",
        )
    )


def _excerpt(stretch: Column) -> Column:
    indices = sequence(stretch.first_word, stretch.first_word + stretch.words - 1)
    return concat_ws(
        "", transform(indices, lambda index: get("spaced", index.cast("int")))
    )


class _BlockSampler:
    """Assigns a source block to every slot of every shard.

    An epoch of a source consists of its full blocks in permuted order, followed by its partial last block.
    A source's final slot is truncated to the number of words needed to reach its target.
    """

    def __init__(self, sizes: np.ndarray, targets: np.ndarray, plan: MixPlan):
        self._sizes = sizes
        self._targets = targets
        self._plan = plan
        self._blocks = -(-sizes // plan.block_words)
        epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        self._slots = epochs * self._blocks - (-remainder // plan.block_words)
        self.shards = math.ceil(self._slots.sum() / plan.shard_blocks)

    def slots_of(self, shard: int) -> pa.RecordBatch:
        length = self._plan.block_words
        offsets, counts = self._source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, position = np.divmod(
            offsets[source] + positions_in_runs(counts), self._blocks[source]
        )
        size, block = self._sizes[source], position.copy()
        is_full = position < size // length
        keys = combine_hashes(
            splitmix64((source + self._plan.seed).astype(np.uint64)),
            epoch.astype(np.uint64),
        )
        block[is_full] = permute_indices(
            position[is_full], size[is_full] // length, keys[is_full]
        )
        epoch_words = np.minimum(size, self._targets[source] - epoch * size)
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([self._plan.seed, shard]).permutation(
                    len(source)
                ),
                "number": source,
                "epoch": epoch,
                "block": block,
                "take": np.minimum(length, epoch_words - position * length),
            }
        )

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count across all preceding shards, and in this shard.

        The shard range is bisected repeatedly, with a separately seeded draw at each split. A shard
        needs only the draws on its own path, yet the counts across all shards add up exactly.
        """
        low = 0
        high = self.shards
        offsets = np.zeros_like(self._slots)
        counts = self._slots
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self._plan.seed, low, high])
            left_counts = _sample_capped_multinomial(
                counts, (middle - low) * self._plan.shard_blocks, rng
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts


def _slots(
    draw: _BlockSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(draw.slots_of, batch["id"].to_pylist())


def _sample_capped_multinomial(
    capacity: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``capacity``, resampling any overflow."""
    counts = np.zeros_like(capacity)
    while shortfall := num_draws - counts.sum():
        remaining = capacity - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, without a lookup table.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                combine_hashes(key + np.uint64(round_idx), right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
