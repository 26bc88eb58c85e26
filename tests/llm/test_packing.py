"""Test that sequence packing preserves every document's token IDs with minimal padding."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelclock.llm.documents import read_table
from parcelclock.llm.packing import (
    PackingConfig,
    balance_steps,
    fill_windows,
    pack_documents,
    assemble_sequences,
)
from parcelclock.llm.queries import packed_pieces
from parcelclock.llm.tokens import BatchEncoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import to_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n, n * n % 700)) for n in range(200)),
    *[(7, "again")] * 50,
]


@pytest.fixture(scope="module")
def ids_of(spark):
    tokenizer = Tokenizer.from_str(read_tokenizer(spark))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_gapless_sequence_lengths(pieces):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
        assert sequence_lengths[piece.sequence_id] <= piece.tier <= 2048
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_tokenizer(name):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()
    fragments = [
        *"   \n\t\r\x1c\x85\xa0 　\0é語😀.,<",
        "the",
        "'s",
        "'",
        "42",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    encoder = BatchEncoder(tokenizer_json)
    for batch in (texts[:1500], texts, texts[:9], [""], [" "]):
        ids, offsets = encoder.encode(pa.array(["cut off", *batch])[1:])
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_every_token_is_packed_exactly_once(spark, as_if_large, ids_of):
    pieces = pack_documents(
        documents(spark, ROWS), PackingConfig(shard_bytes=400_000)
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in ROWS]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3
    get_gapless_sequence_lengths(pieces)


def test_sequences_are_independent_of_partitioning_and_padded_to_tier(spark):
    docs_df = documents(spark, ROWS[:14] + ROWS[17:])
    sequences = to_sorted_rows(assemble_sequences(pack_documents(docs_df)))
    assert sequences == to_sorted_rows(
        assemble_sequences(pack_documents(docs_df.repartition(5)))
    )
    assert all(
        len(ids) == 4 * tier >= 4 * sum(lengths)
        for _, tier, _, _, lengths, ids in sequences
    )


def test_long_windows_are_filled_from_shorter_tiers():
    windows = fill_windows(
        [12, 4, 3, 3, 2, 16, 1], PackingConfig(tiers=(4, 16), slack=0)
    )
    actual = [(tier, [piece.length for piece in pieces]) for tier, pieces in windows]
    assert actual == [(16, [16]), (16, [12, 4]), (4, [3, 1]), (4, [3, 1]), (4, [1])]


def test_each_step_has_single_tier_and_balanced_worker_loads():
    rng = np.random.default_rng(0)
    tiers = np.repeat([512, 2048], 640)
    costs = (tiers**2 * rng.uniform(0.2, 1, len(tiers))).astype(int)
    steps = defaultdict(lambda: defaultdict(list))
    for step, worker, tier, cost in zip(
        *balance_steps(tiers, costs, PackingConfig()), tiers, costs
    ):
        steps[step][worker].append((tier, cost))
    for workers in steps.values():
        token_counts, loads = np.array(
            [np.sum(batch, axis=0) for batch in workers.values()]
        ).T
        assert len({tier for batch in workers.values() for tier, _ in batch}) == 1
        assert token_counts.tolist() == [4096] * 8 and loads.max() < 1.05 * loads.min()


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_packed_pieces_on_sample_data(spark, sample_data, ids_of):
    data_dir = sample_data("sf0.01")
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    pieces = packed_pieces(spark, data_dir).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            packed_counts[piece.doc_id],
            zlib.crc32(expected_ids),
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    lengths = get_gapless_sequence_lengths(pieces)
    assert sum(lengths) > 0.995 * sum(
        n if n.bit_count() == 1 else 2048 for n in lengths
    )
