"""Tests for exact deduplication against a reference implementation that groups by full text."""

import hashlib

import pytest
from pyspark.sql.functions import length

from parcelclock.llm.documents import filter_kept_documents
from parcelclock.llm.exact_dedup import find_exact_duplicates, with_chunks
from parcelclock.llm.queries import exact_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_matches_statement,
    documents,
    generate_text,
)
from tests.support.compare import assert_same_rows, to_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, generate_text(n % 4, 300).upper() if n % 3 else generate_text(n % 4, 300))
        for n in range(30)
    ),
    (40, "one. two. "),
    (41, " two.one. "),
    (42, "one. two. one. two. "),
]


def brute_force_exact_dedup(rows):
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (member_id for member_id in group if member_id is not None), default=None
        )
        digest = hashlib.sha256(ascii_lower(text).encode()).hexdigest()
        yield doc_id, keep_id, len(group), doc_id == keep_id, digest


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_duplicate_groups_match_brute_force(spark, rows):
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows)).drop("row_key"),
        brute_force_exact_dedup(rows),
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, as_if_large):
    result = find_exact_duplicates(
        documents(spark, ROWS), 2, fingerprint=lambda chunk: length(chunk) % 2
    )
    assert_same_rows(result.drop("row_key"), brute_force_exact_dedup(ROWS))


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [
        generate_text(1, 5000),
        "New opening. " + generate_text(1, 5000),
        "",
        "😀" * 100_000,
        "a.\n" * 9000,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    chunks = dict(to_sorted_rows(with_chunks(df, 8)))
    assert all("".join(chunks[text]) == text for text in texts)
    assert (
        len(chunks[texts[0]]) > 20
        and len(set(chunks[texts[1]]) - set(chunks[texts[0]])) <= 2
    )
    assert max(len(chunk) for text in texts for chunk in chunks[text]) <= 4 * 8 * 256


def test_keeps_one_row_per_distinct_text(spark):
    docs = documents(spark, ROWS)
    deduplicated = filter_kept_documents(docs, find_exact_duplicates(docs))
    assert deduplicated.columns == docs.columns
    texts = [ascii_lower(row.text) for row in deduplicated.collect()]
    assert sorted(texts) == sorted({ascii_lower(text) for _, text in ROWS})


def test_matches_sql_spec_on_sample_data(spark, sample_data):
    folder = sample_data("sf0.01")
    assert_matches_statement(
        exact_duplicate_groups(spark, folder), "exact_duplicate_groups", folder
    )
