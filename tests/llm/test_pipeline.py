"""Test the pipeline stages in order on a synthetic corpus with known low-quality and duplicate documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from parcelclock.llm.documents import read_table
from parcelclock.paths import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)

CLEAN_ROWS = [(n, generate_text(n, 150)) for n in range(100)]
LOW_QUALITY_ROWS = [
    (n, generate_text(n, 60).replace(" ", "$$$ ")) for n in range(100, 140)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1].capitalize()),
    (201, CLEAN_ROWS[0][1]),
    (202, replace_random_words(CLEAN_ROWS[1][1], 0, 1)),
]


def write_corpus(spark, data_dir, rows):
    rows_with_source = [
        (*row, ("a", "b", None)[index % 3]) for index, row in enumerate(rows)
    ]
    docs_df = documents(spark, rows_with_source, "source string").withColumn(
        "n_chars", length("text")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(n, int(n < 100)) for n in range(0, 140, 2)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return data_dir


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + EDGE_CASE_ROWS,
    )
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def get_dropped_by_stage(outputs, stage_index):
    before, after = (
        Counter(row.doc_id for row in rows)
        for rows in outputs[stage_index : stage_index + 2]
    )
    assert after <= before
    return before - after


def test_removes_low_quality_and_keeps_clean_documents(outputs):
    assert {n for n in get_dropped_by_stage(outputs, 0) if n < 900} == {
        n for n, _ in LOW_QUALITY_ROWS
    }


def test_removes_exact_duplicates(outputs):
    assert get_dropped_by_stage(outputs, 1) == Counter([0, 200, 900, 903, 907, None])


def test_removes_near_duplicates(outputs):
    assert get_dropped_by_stage(outputs, 2) == Counter([202, 912])


def test_mixing_increases_word_count_by_50_percent(outputs):
    before, after = (
        sum(len(split_words(row.text)) for row in rows) for rows in outputs[3:5]
    )
    assert after == pytest.approx(1.5 * before, abs=2)
    assert all(row.n_chars == len(row.text) for row in outputs[4])


def test_every_mixed_row_is_packed(outputs):
    first_pieces = [piece for piece in outputs[5] if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row.doc_id for row in outputs[4]
    )
    assert sum(piece.length for piece in outputs[5]) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
