"""Test the quality classifier on held-out documents. Low-quality texts are deliberately corrupted."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from parcelclock.llm import quality
from parcelclock.llm.documents import read_table
from parcelclock.llm.quality import QualityTrainingConfig, train_quality_model
from parcelclock.llm.queries import quality_scores
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_same_rows, to_sorted_rows

SMALL_TRAINING_CONFIG = QualityTrainingConfig(buckets=2**16, fewest_steps=1000)


def make_text(doc_id):
    words = generate_text(doc_id, 40).split()
    repetitive_text = " ".join(word for word in words[:8] for _ in range(5))
    return {0: " ".join(f"{word}###" for word in words), 1: repetitive_text}.get(
        doc_id % 5, " ".join(words)
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 5 > 1)) for n in range(150)),
        (900, 0),
        (903, None),
        (None, 1),
        (3, 1),
    ]
    docs_df = documents(
        spark, [*((n, make_text(n)) for n in range(150)), *EDGE_CASE_ROWS]
    )
    return train_quality_model(
        docs_df, make_labels_df(spark, labels), SMALL_TRAINING_CONFIG
    )


def test_classifies_unseen_texts(spark, model):
    scored_df = model.score(
        documents(spark, [(n, make_text(n)) for n in range(1000, 1200)])
    )
    assert all(
        (score > 0.5) == (n % 5 > 1)
        for n, score in to_sorted_rows(scored_df, "doc_id", "score")
    )


def test_score_is_softmax_of_projected_mean_embedding(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, make_text(0)),
        (2, make_text(2) + " " + make_text(5) * 500),
    ]
    expected = []
    for doc_id, text in rows:
        [(feature_indices, feature_weights)] = quality._iter_feature_bags(
            pa.array([text or ""]), SMALL_TRAINING_CONFIG
        )
        exp_logits = np.exp(
            feature_weights @ model.embeddings[feature_indices] @ model.output
        )
        expected.append((doc_id, text, float(exp_logits[1] / exp_logits.sum())))
    actual = to_sorted_rows(
        model.score(documents(spark, rows)), "doc_id", "text", "score"
    )
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in to_sorted_rows(expected)], abs=1e-4
    )
    scores = {doc_id: score for doc_id, _, score in actual}
    assert scores[900] == scores[901] == scores[902] == 0.5 and scores[2] < 0.1


def test_without_labels_or_documents(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:5])
    model = train_quality_model(
        docs_df, make_labels_df(spark, []), SMALL_TRAINING_CONFIG
    )
    assert to_sorted_rows(model.score(docs_df), "score") == [(0.5,)] * 5
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("bounds", "taken"), [({"most_examples": 7}, 7), ({"most_bytes": 35}, 4)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, taken):
    monkeypatch.setattr(quality, "fit", lambda examples, config: len(examples))
    docs_df = documents(spark, [(n, "ten bytes.") for n in range(50)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(500)])
    assert (
        train_quality_model(docs_df, labels_df, QualityTrainingConfig(**bounds))
        == taken
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    data_dir = sample_data("sf0.01")
    labels = dict(
        to_sorted_rows(read_table(spark, data_dir, "labels"), "doc_id", "quality")
    )
    scores = quality_scores(spark, data_dir).collect()
    held_out_ids = {
        row.doc_id for row in scores if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert all(
        (row.held_out, row.predicted) == (row[0] in held_out_ids, row.score >= 0.3)
        for row in scores
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row[0] in labels
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_labels = [
        (n, 1 - label if n in held_out_ids else label) for n, label in labels.items()
    ]
    make_labels_df(spark, flipped_labels).toDF("doc_id", "quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    text_only_df = (
        read_table(spark, data_dir, "documents").select("doc_id", "text").repartition(3)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(quality_scores(spark, tmp_path), scores)
