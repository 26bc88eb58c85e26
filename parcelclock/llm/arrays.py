"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
            # Arrow's pool would otherwise retain the memory freed while processing the slice.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's running hash with its next element."""
    return splitmix64(state * np.uint64(0x9E3779B97F4A7C15) + values)


class TokenizedTexts(NamedTuple):
    """A vocabulary and its hashes, with each token's vocabulary index and source text index."""

    vocabulary: list[str]
    hashes: np.ndarray
    word: np.ndarray
    text: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Each distinct word is hashed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary)), np.uint64
    )
    text_indices = np.repeat(
        np.arange(len(texts)), token_lists.value_lengths().to_numpy()
    )
    return TokenizedTexts(
        vocabulary, hashes, encoded.indices.to_numpy()[is_word], text_indices[is_word]
    )


def get_tile_side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides. In a diagonal tile, both cover all rows."""
    return np.flatnonzero(tile["left"].to_numpy()), np.flatnonzero(
        tile["right"].to_numpy()
    )


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 of a small graph with the smallest node ID in their component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent
