"""A quality classifier on subword embeddings (Joulin et al., 2017), trained with NumPy.

Words, word bigrams and character n-grams are hashed to buckets of a learned embedding table. A document
is classified by a softmax over the mean of its embeddings. Training uses stochastic gradient descent
on a bounded sample; scoring processes every word of every document and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, octet_length, xxhash64

from parcelclock.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    positions_in_runs,
    slice_text_batches,
    tokenize_words,
)
from parcelclock.llm.documents import text_or_empty
from parcelclock.llm.spread import repartition_small_input

_SLICE_BYTES = 1_000_000
_TRAINING_SLICE_BYTES = 250_000


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Model dimensions and training hyperparameters.

    Attributes:
        most_examples, most_bytes: Limits on the training sample. Whole labelled documents are selected
            in order of their hashed ids until either limit is reached.
        buckets, dimensions: Number of rows and columns in the embedding table.
        character_grams: Minimum and maximum character n-gram length.
        epochs, fewest_steps: Passes over the sample, increased for small samples to reach about
            ``fewest_steps`` steps.
    """

    most_examples: int = 5000
    most_bytes: int = 12_000_000
    buckets: int = 2**20
    dimensions: int = 8
    character_grams: tuple[int, int] = (2, 4)
    epochs: int = 5
    fewest_steps: int = 5000
    learning_rate: float = 0.5
    seed: int = 0


class Features(NamedTuple):
    """Embedding row indices for a batch of texts. Word features are stored once per distinct word."""

    word_rows: np.ndarray
    word_of_row: np.ndarray
    rows_per_word: np.ndarray
    word: np.ndarray
    text_of_word: np.ndarray
    pair_rows: np.ndarray


def extract_features(texts: pa.Array, config: QualityTrainingConfig) -> Features:
    """Hash words, their character n-grams (with boundary markers) and word bigrams to buckets."""
    words = tokenize_words(texts)
    padded_words = [f" {word} " for word in words.vocabulary]
    code_points = np.frombuffer(
        "".join(padded_words).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    char_to_word = np.repeat(
        np.arange(len(padded_words)), np.fromiter(map(len, padded_words), np.int64)
    )
    hashes = [words.hashes]
    word_ids = [np.arange(len(padded_words))]
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, config.character_grams[1] + 1):
        last_code_points = code_points[length - 1 :]
        ngram_hashes = combine_hashes(
            ngram_hashes[: len(last_code_points)], last_code_points
        )
        if length >= config.character_grams[0]:
            within_word = (
                char_to_word[: len(ngram_hashes)] == char_to_word[length - 1 :]
            )
            hashes.append(ngram_hashes[within_word])
            word_ids.append(char_to_word[: len(ngram_hashes)][within_word])

    token_hashes = words.hashes[words.word]
    prev_hashes = np.where(
        np.diff(words.text, prepend=-1) == 0, np.roll(token_hashes, 1), np.uint64(0)
    )
    # All repeated-word bigrams share a bucket, so that repetition is also detected for unseen words.
    bigram_hashes = np.where(
        prev_hashes == token_hashes,
        np.uint64(0),
        combine_hashes(prev_hashes, token_hashes),
    )
    feature_to_word = np.concatenate(word_ids)
    return Features(
        (np.concatenate(hashes) % config.buckets).view(np.int64),
        feature_to_word,
        np.bincount(feature_to_word),
        words.word,
        words.text,
        (bigram_hashes % config.buckets).view(np.int64),
    )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with an embedding table and a softmax output layer."""

    shape: QualityTrainingConfig
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed solely from the full ``text``.

        Null or blank text has no features and scores 0.5, as does all text if the training set was
        empty. All rows and other columns are preserved; an existing ``score`` column is replaced.
        """
        # Mean pooling and the output layer are both linear, so each embedding reduces to a scalar margin.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        broadcast_margins = docs.sparkSession.sparkContext.broadcast(margins)
        config = self.shape

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            scores = [
                _predict_probabilities(batch["text"], broadcast_margins.value, config)
                for batch in batches
            ]
            return pa.array(np.concatenate([[], *scores]))

        return repartition_small_input(docs).withColumn(
            "score", predict_probability(text_or_empty())
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Null and other labels are ignored, and an id with both labels is treated as 0. The result is
    deterministic regardless of input partitioning.
    """
    sort_keys = [xxhash64(lit(config.seed), "doc_id"), "doc_id"]
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = sampled_labels.orderBy(*sort_keys).limit(config.most_examples)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = texts.distinct().orderBy(*sort_keys, "text").limit(config.most_examples)
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy(lit(0)).orderBy(*sort_keys, "text")
    )
    sample = sample.withColumn("size", cumulative_bytes).filter(
        f"size - octet_length(text) < {config.most_bytes}"
    )
    return fit(sample.select("text", "label").toArrow(), config)


def fit(examples: pa.Table, config: QualityTrainingConfig) -> QualityModel:
    """Minimize cross-entropy on (``text``, ``label``) by per-example SGD with learning rate decay."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    batches = slice_text_batches(examples.to_batches(), _TRAINING_SLICE_BYTES)
    bags = [
        bag for batch in batches for bag in _iter_feature_bags(batch["text"], config)
    ]
    labels = examples["label"].to_numpy().astype(int)
    epochs = max(config.epochs, config.fewest_steps // max(len(bags), 1))
    example_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_index in enumerate(example_order):
        bucket_ids, feature_weights = bags[example_index]
        learning_rate = config.learning_rate * (1 - step / len(example_order))
        vectors = embeddings.take(bucket_ids, axis=0)
        mean = feature_weights @ vectors
        error = _softmax(mean @ output)
        error[labels[example_index]] -= 1
        # Averaging dilutes a long text's gradient; rescale so its mean moves as far as a short text's.
        update_weights = feature_weights / max(feature_weights @ feature_weights, 1e-9)
        embeddings[bucket_ids] = vectors - np.outer(
            update_weights, learning_rate * (output @ error)
        )
        output -= np.outer(mean, learning_rate * error / max(1, mean @ mean))
    return QualityModel(config, embeddings, output)


def _iter_feature_bags(
    texts: pa.Array, config: QualityTrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct bucket ids and their relative frequencies."""
    features = extract_features(texts, config)
    buckets_by_word = features.word_rows[
        np.argsort(features.word_of_row, kind="stable")
    ]
    word_offsets = lengths_to_offsets(features.rows_per_word)
    text_offsets = np.searchsorted(features.text_of_word, np.arange(len(texts) + 1))
    for start, end in zip(text_offsets, text_offsets[1:]):
        word_ids = features.word[start:end]
        lengths = features.rows_per_word[word_ids]
        word_buckets = buckets_by_word[
            np.repeat(word_offsets[word_ids], lengths) + positions_in_runs(lengths)
        ]
        all_buckets = np.concatenate(
            [word_buckets, features.pair_rows[start:end]], dtype=np.int32
        )
        bucket_ids, counts = np.unique(all_buckets, return_counts=True)
        yield bucket_ids, (counts / max(len(all_buckets), 1)).astype(np.float32)


def _predict_probabilities(
    texts: pa.Array, margins: np.ndarray, config: QualityTrainingConfig
) -> np.ndarray:
    features = extract_features(texts, config)
    word_margins = np.bincount(features.word_of_row, margins[features.word_rows])

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(features.text_of_word, values, len(texts))

    total_margin = sum_by_text(
        word_margins[features.word] + margins[features.pair_rows]
    )
    mean_margin = total_margin / np.maximum(
        sum_by_text(features.rows_per_word[features.word] + 1), 1
    )
    return 0.5 + 0.5 * np.tanh(mean_margin / 2)


def _softmax(logits: Sequence[float]) -> np.ndarray:
    exp_logits = np.exp(logits - np.max(logits))
    return exp_logits / exp_logits.sum()
