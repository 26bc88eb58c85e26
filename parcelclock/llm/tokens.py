"""Batch tokenization that encodes each distinct word only once."""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from parcelclock.llm.arrays import lengths_to_offsets
from parcelclock.paths import Folder, SharedPath

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_WORDS_PER_CALL = 256
_CALLS_PER_BATCH = 64
_MAX_CACHED_WORDS = 600_000


def read_tokenizer(spark: SparkSession, path: Folder | None = None) -> str:
    """Read tokenizer JSON from a local path or URI, defaulting to the vocabulary in TOKENIZER_DIR."""
    path = os.fspath(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    if (definition := SharedPath(spark, uri).read_text()) is None:
        raise FileNotFoundError(path)
    return definition


class BatchEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Byte-level BPE never merges across a space that precedes a non-whitespace character, or between a
    letter and a following comma or period. Texts are split at these boundaries, and only uncached
    words are sent to the tokenizer. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Each Spark task has one core, so extra threads would only use more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens, ids = zip(*self._tokenizer.get_vocab().items())
        self.id_type = np.dtype("<u2" if max(ids) < 2**16 else "<u4")
        self._bytes_of_id = np.bincount(ids, list(map(len, tokens))).astype(np.int64)

        self._cuts_at_spaces = _cuts_at_spaces(config)
        added_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._starts_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]
        )
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._known: list[tuple[pa.Array, pa.Array]] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and each text's offset into it."""
        if not self._cuts_at_spaces:
            ids_per_text = self._encode_each(texts.to_pylist())
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words, word_offsets = self._cut(texts)
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = _get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_indices] = self._starts_word[data[1:][space_indices]]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
        is_boundary[before_punctuation + 1] = self._is_letter[data[before_punctuation]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _build_string_array(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        """Return token IDs for distinct words, encoding only cache misses.

        The cache keeps the first words seen, which usually include the most common ones.
        """
        cached_words = pa.chunked_array([chunk for chunk, _ in self._known], words.type)
        word_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        new_ids = self._encode_words(new_words)
        token_ids = pa.concat_arrays([*(ids for _, ids in self._known), new_ids]).take(
            cache_indices
        )
        if (
            len(cached_words) < _MAX_CACHED_WORDS
            and cached_words.nbytes < 32 * _MAX_CACHED_WORDS
        ):
            self._known.append((new_words, new_ids))
        return token_ids

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words, concatenating them into chunks wherever tokens cannot span the boundary."""
        data, offsets = _get_utf8_buffers(words)
        first_bytes = data[offsets[:-1]]
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_chunk_start = (first_bytes != ord(" ")) | ~self._starts_word[second_bytes]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = _build_string_array(
            data, offsets[np.append(is_chunk_start, True)]
        ).to_pylist()
        ids = np.concatenate([np.empty(0, self.id_type), *self._encode_each(chunks)])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._bytes_of_id[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_each(self, texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(encoding.ids, self.id_type)
            for start in range(0, len(texts), _CALLS_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _CALLS_PER_BATCH], add_special_tokens=False
            )
        ]


def _cuts_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens_are_safe = all(
        token["content"].isascii()
        and set(token["content"]).isdisjoint(" ,.")
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            model.get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and added_tokens_are_safe
    )


def _get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and each text's byte offset."""
    texts = texts.cast(pa.large_string())
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int64, 1, 8 * texts.offset)[0]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
