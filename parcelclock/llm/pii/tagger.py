"""Training and sliding-window inference for the character-level PII tagger."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from parcelclock.llm.arrays import lengths_to_offsets
from parcelclock.llm.pii import network
from parcelclock.llm.pii.patterns import KINDS, Span

Example = tuple[str, Sequence[Span]]

# BIO tagging: 0 is outside any span; kind k has begin tag 2k + 1 and inside tag 2k + 2.
_NUM_TAGS = 1 + 2 * len(KINDS)
# Each ASCII character has its own id; all other characters share the last id.
_VOCAB_SIZE = 129
_WINDOW_BATCH_SIZE = 512
_MAX_GRADIENT_NORM = 5.0

# Spans are trimmed of whitespace, and every kind of PII contains a digit, an at sign or a bracket.
_TRIMMED_VALUE_PATTERN = re.compile(r"\S(?:.*\S)?", re.DOTALL)
_NON_PROSE_PATTERN = re.compile(r"[0-9@(\[]")


@dataclass(frozen=True)
class TaggerTrainingConfig:
    """Network dimensions and hyperparameters for Adam training on batches of fixed-length chunks."""

    embedding: int = 8
    hidden: int = 12
    steps: int = 500
    batch: int = 32
    piece_length: int = 72
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class Tagger:
    """A trained network and its inference settings.

    Attributes:
        core, margin: Number of characters tagged per window, and of context characters on each side.
        shortest: Minimum span length in characters.
    """

    weights: network.Weights
    core: int = 320
    margin: int = 32
    shortest: int = 7

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text, independently of the other texts in the batch.

        Overlapping windows are decoded separately, and each character is tagged by the window whose
        core contains it. Spans are then extracted from the full tag sequence, so they can cross window
        boundaries. If windows disagree on a span's kind, a majority vote over its characters decides.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        offsets = lengths_to_offsets(
            -(-(lengths + self.margin) // self.core) * self.core
        )
        char_ids = np.full(offsets[-1] + 2 * self.margin, ord(" "), np.uint8)
        for start, text in zip(offsets + self.margin, texts):
            char_ids[start : start + len(text)] = _encode_text(text)

        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for kind, start, end in _tags_to_spans(self._tags(char_ids)) if texts else []:
            row = np.searchsorted(offsets, (start + end) // 2, side="right") - 1
            start = max(start - offsets[row], 0)
            end = min(end - offsets[row], lengths[row])
            match = _TRIMMED_VALUE_PATTERN.search(texts[row], start, end)
            if (
                match
                and len(match[0]) >= self.shortest
                and _NON_PROSE_PATTERN.search(match[0])
            ):
                spans_by_text[row].append(Span(kind, *match.span()))
        return spans_by_text

    def _tags(self, char_ids: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(char_ids, self.core + 2 * self.margin)[
            :: self.core
        ]
        tags = np.empty((len(windows), self.core), np.uint8)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            scores = network.compute_tag_scores(self.weights, windows[batch].T)
            batch_tags = network.decode_tags(scores, self.weights.transitions)
            tags[batch] = batch_tags[self.margin : self.margin + self.core].T
        return tags.ravel()


def train_tagger(
    examples: Sequence[Example], config: TaggerTrainingConfig = TaggerTrainingConfig()
) -> Tagger:
    """Train a tagger on texts with labelled spans. Training is deterministic."""
    rng = np.random.default_rng(config.seed)
    char_ids, tags = _build_training_stream(examples, config.piece_length)
    weights = network.initialize_weights(
        _VOCAB_SIZE, _NUM_TAGS, config.embedding, config.hidden, rng
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        starts = rng.integers(
            len(char_ids) - config.piece_length + 1, size=config.batch
        )
        indices = starts + np.arange(config.piece_length)[:, None]
        _, gradients = network.compute_loss_and_gradients(
            weights, char_ids[indices], tags[indices]
        )
        norm = np.sqrt(sum(float((gradient**2).sum()) for gradient in gradients))
        scale = 1 / max(config.batch, float(norm) / _MAX_GRADIENT_NORM)
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - (step - 1) / config.steps)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (scale * gradient - first_moment)
            second_moment += 0.01 * ((scale * gradient) ** 2 - second_moment)
            param -= (
                learning_rate
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return Tagger(weights)


def _encode_text(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _VOCAB_SIZE - 1
    )


def _build_training_stream(
    examples: Sequence[Example], padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the examples with spaces and return the character ids and their BIO tags."""
    char_ids = _encode_text(" ".join(text for text, _ in examples) + " " * padding)
    tags = np.zeros(len(char_ids), np.uint8)
    for offset, (_, spans) in zip(
        lengths_to_offsets([len(text) + 1 for text, _ in examples]), examples
    ):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * KINDS.index(kind) + 2
            tags[offset + start] -= 1
    return char_ids, tags


def _tags_to_spans(tags: np.ndarray) -> list[Span]:
    """Convert runs of non-zero tags to spans, starting a new span at each begin tag."""
    tagged_indices = np.flatnonzero(tags)
    is_span_start = (np.diff(tagged_indices, prepend=-2) > 1) | (
        tags[tagged_indices] % 2 == 1
    )
    return [
        Span(KINDS[np.bincount((tags[run] - 1) // 2).argmax()], run[0], run[-1] + 1)
        for run in np.split(tagged_indices, np.flatnonzero(is_span_start))[1:]
    ]
