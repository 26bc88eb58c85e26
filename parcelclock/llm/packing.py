"""Sequence packing of documents into multiple context lengths (Yao et al., 2025).

Each document goes to the shortest context tier that fits it, so short ones avoid long-context attention
costs. Tiers are packed longest first, and leftover space in a window is filled from the shorter tiers.
Sequences of the same tier and similar attention cost are then batched into steps to avoid stragglers.

Token ids are shuffled once, hash-partitioned into shards of bounded size. Each shard is a representative
sample of the corpus and is packed independently, at the cost of one partially filled window per shard.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from parcelclock.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    slice_text_batches,
)
from parcelclock.llm.documents import text_or_empty
from parcelclock.llm.spread import repartition_small_input
from parcelclock.llm.tokens import BatchEncoder, read_tokenizer
from parcelclock.operators.skew import transform_with_skew_split
from parcelclock.paths import Folder

_SLICE_BYTES = 3_000_000
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKED_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, tier int, "
    "step_id long, worker int, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Layout of the packed training data.

    Attributes:
        tiers: Context lengths, in ascending order.
        end_id: End-of-document token id, appended to every document.
        slack: Maximum padding allowed in a window of the longest tier to avoid splitting a document.
            Windows of the other tiers are filled exactly.
        workers, worker_tokens: Number of workers, and tokens per worker in a step. Each step uses one tier.
        shard_bytes: Approximate bytes of text packed per task.
    """

    tiers: tuple[int, ...] = (128, 512, 2048)
    end_id: int = 1
    slack: int = 4
    workers: int = 8
    worker_tokens: int = 4096
    shard_bytes: int = 8_000_000

    def __post_init__(self):
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError(f"tiers must be positive and ascending, not {self.tiers}")


def pack_documents(
    docs: DataFrame,
    layout: PackingConfig = PackingConfig(),
    tokenizer_file: Folder | None = None,
) -> DataFrame:
    """Tokenize documents and pack every token into exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, the sequence's ``tier``, ``step_id``
    and ``worker``, and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only
    the end token, and a long one is split across as many windows as needed. Duplicate rows are each packed,
    and a null id is treated like any other. The result does not depend on input partitioning.

    Sets the session's maximum Arrow batch size in bytes if it is not already configured.
    """
    spark = docs.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * _SLICE_BYTES)
    tokenizer_definition = read_tokenizer(spark, tokenizer_file)
    id_type = BatchEncoder(tokenizer_definition).id_type
    doc_id_ddl = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_shards = math.ceil(total_bytes / layout.shard_bytes)
    salted = transform_with_skew_split(
        texts, "doc_id", usual=_with_text_salt, hot=_with_duplicate_salt
    )
    pieces = repartition_small_input(salted).mapInArrow(
        partial(
            _cut,
            spark.sparkContext.broadcast({"definition": tokenizer_definition}),
            layout,
        ),
        f"{doc_id_ddl}, salt long, start long, doc_tokens long, ids binary",
    )
    return (
        pieces.withColumn(
            "shard", pmod(xxhash64("doc_id", "salt", "start"), lit(num_shards))
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, layout, id_type),
            f"{doc_id_ddl}, {_PACKED_SCHEMA}",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` zero-padded to the tier and its ``piece_lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = call_function("rpad", ids, 4 * col("tier"), lit(b"\0")).alias("ids")
    keys = ["sequence_id", "tier", "step_id", "worker"]
    grouped = pieces.groupBy(keys).agg(sorted_pieces)
    return grouped.select(*keys, col("pieces.length").alias("piece_lengths"), padded)


def _with_text_salt(texts: DataFrame) -> DataFrame:
    return texts.withColumn("salt", xxhash64("text"))


def _with_duplicate_salt(texts: DataFrame) -> DataFrame:
    """Give each duplicate of a row its own salt, to distribute the duplicates across shards."""
    counts = texts.groupBy("doc_id", "text").count()
    chunks = counts.withColumn("run", explode(expr("sequence(0, count - 1, 65536)")))
    copy_idx = explode(expr("sequence(run, least(run + 65536, count) - 1)"))
    copies = chunks.repartition("doc_id", "text", "run").withColumn("copy", copy_idx)
    return copies.select("doc_id", "text", xxhash64("text", "copy").alias("salt"))


def _cut(
    shared: Broadcast, layout: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into full windows of the longest tier, plus a remainder."""
    # Workers reuse a broadcast value across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = BatchEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    max_length = layout.tiers[-1]
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], layout.end_id)
        doc_tokens = np.diff(bounds) + 1
        num_pieces = -(-doc_tokens // max_length)
        row = np.repeat(np.arange(len(batch)), num_pieces)
        start = positions_in_runs(num_pieces) * max_length
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "salt": batch["salt"].take(row),
                "start": start,
                "doc_tokens": doc_tokens[row],
                "ids": _to_binary_array(
                    ids, np.minimum(max_length, doc_tokens[row] - start)
                ),
            }
        )


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class Piece(NamedTuple):
    """A slice of ``length`` token ids from an input ``row``, starting at offset ``skip``."""

    row: int
    skip: int
    length: int


class _PiecePool:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self):
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def add(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            insort(self._lengths, piece.length)
        self._pieces.setdefault(piece.length, []).append(piece)

    def has_one_within(self, capacity: int) -> bool:
        return self._lengths[0] <= capacity

    def take(self, capacity: int) -> Piece:
        """Pop the longest piece that fits. If none fits, split the shortest and put its remainder back."""
        index = max(bisect_right(self._lengths, capacity) - 1, 0)
        piece = self._pieces[self._lengths[index]].pop()
        if not self._pieces[piece.length]:
            del self._pieces[piece.length], self._lengths[index]
        if piece.length > capacity:
            self.add(Piece(piece.row, piece.skip + capacity, piece.length - capacity))
        return Piece(piece.row, piece.skip, min(piece.length, capacity))


def fill_windows(
    lengths: list[int], layout: PackingConfig
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield each window's tier and pieces, using best-fit decreasing bin packing.

    The longest remaining piece starts a window of its own tier. Repeatedly adding the longest piece that
    fits uses that tier first and then the shorter ones; a piece is split only if none fits.
    """
    pool = _PiecePool()
    for row, length in enumerate(lengths):
        pool.add(Piece(row, 0, length))
    while pool:
        window = [pool.take(layout.tiers[-1])]
        tier = layout.tiers[bisect_left(layout.tiers, window[0].length)]
        remaining = tier - window[0].length
        slack = layout.slack * (tier == layout.tiers[-1])
        while pool and (remaining > slack or pool.has_one_within(remaining)):
            window.append(pool.take(remaining))
            remaining -= window[-1].length
        yield tier, window


def balance_steps(
    tiers: np.ndarray, costs: np.ndarray, layout: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each sequence a step and worker, sorting each tier by cost and distributing in snake order."""
    step = np.empty(len(tiers), np.int64)
    worker = np.empty(len(tiers), np.int32)
    num_steps = 0
    for tier in np.unique(tiers):
        indices = np.flatnonzero(tiers == tier)
        indices = indices[np.argsort(-costs[indices], kind="stable")]
        round_idx, position = np.divmod(np.arange(len(indices)), layout.workers)
        step[indices] = num_steps + round_idx // max(layout.worker_tokens // tier, 1)
        worker[indices] = np.where(
            round_idx % 2, layout.workers - 1 - position, position
        )
        num_steps = step[indices[-1]] + 1
    return step, worker


def _pack_shard(shard: pa.Table, layout: PackingConfig, id_type: np.dtype) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in ("salt", "doc_id", "start")])
    ids = [np.frombuffer(raw, id_type) for raw in shard["ids"].to_pylist()]
    tiers, windows = zip(*fill_windows([len(row) for row in ids], layout))
    pieces = [piece for window in windows for piece in window]
    row, skip, length = np.array(pieces).T
    num_pieces = [len(window) for window in windows]
    sequence = np.repeat(np.arange(len(windows)), num_pieces)
    first_piece = lengths_to_offsets(num_pieces)[:-1]
    tiers = np.array(tiers, np.int32)
    token_offsets = lengths_to_offsets(length)[:-1]
    step, worker = balance_steps(tiers, np.add.reduceat(length**2, first_piece), layout)
    base_id = shard["shard"][0].as_py() << 32
    packed = [
        ids[piece.row][piece.skip : piece.skip + piece.length] for piece in pieces
    ]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(row),
            "start": shard["start"].to_numpy()[row] + skip,
            "length": length,
            "doc_tokens": shard["doc_tokens"].take(row),
            "sequence_id": base_id + sequence,
            "offset": token_offsets - token_offsets[first_piece][sequence],
            "tier": tiers[sequence],
            "step_id": base_id + step[sequence],
            "worker": worker[sequence],
            "ids": _to_binary_array(np.concatenate(packed, dtype="<u4"), length),
        }
    )
