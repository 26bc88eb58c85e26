"""PII detection and masking for a corpus. Texts are scanned in full, without a shuffle."""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from parcelclock.llm.arrays import slice_text_batches
from parcelclock.llm.documents import text_or_empty
from parcelclock.llm.pii.examples import generate_synthetic_examples, sample_passages
from parcelclock.llm.pii.patterns import Span, sort_spans, find_pattern_spans
from parcelclock.llm.pii.tagger import Tagger, train_tagger
from parcelclock.llm.spread import repartition_small_input

_SLICE_BYTES = 4_000_000


def train_tagger_on_documents(docs: DataFrame, max_passages: int = 2000) -> Tagger:
    """Train a tagger on synthetic PII injected into up to ``max_passages`` sampled passages."""
    return train_tagger(
        generate_synthetic_examples(sample_passages(docs, max_passages))
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of (``kind``, ``start``, ``end``, ``learned``), sorted by start and then kind.

    Offsets are code points in ``text``, end exclusive. All pattern matches are included. Tagger spans not
    contained in a pattern match are added with ``learned`` set. A null or empty text has no spans, and long
    texts are not truncated. All rows and other columns are preserved; an existing ``spans`` is overwritten.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "learned": pa.bool_(),
    }

    @arrow_udf("array<struct<kind string, start long, end long, learned boolean>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans = []
        for batch in slice_text_batches(
            [pa.record_batch({"text": texts})], _SLICE_BYTES
        ):
            tagger_spans = tagger.spans(batch["text"].to_pylist())
            spans += map(
                list, map(_merge_spans, find_pattern_spans(batch["text"]), tagger_spans)
            )
        return pa.array(spans, pa.list_(pa.struct(fields)))

    return repartition_small_input(docs).withColumn(
        "spans", detect_spans(text_or_empty())
    )


def mask_spans(docs: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with ``[KIND]``. Overlapping spans share the first's mask."""

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return docs.withColumn("text", mask_texts(make_valid_utf8("text"), "spans"))


def _merge_spans(
    certain: list[Span], learned: list[Span]
) -> Iterator[tuple[str, int, int, bool]]:
    starts = [span.start for span in certain]
    running_max_end = list(accumulate((span.end for span in certain), max, initial=0))
    uncovered = {
        span
        for span in learned
        if running_max_end[bisect_right(starts, span.start)] < span.end
    }
    return ((*span, span in uncovered) for span in sort_spans([*certain, *uncovered]))


def _mask_text(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return text and "".join([*parts, text[cursor:]])
