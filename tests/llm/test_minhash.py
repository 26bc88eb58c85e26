"""Test MinHash near-duplicate grouping against a brute-force reference."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from parcelclock.llm.minhash import (
    CirculantHasher,
    MinHash,
    find_near_duplicates,
    compute_shingle_sets,
)
from parcelclock.llm.queries import near_duplicate_groups
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support.compare import assert_same_rows


def get_shingles(text, width):
    words = corpus.split_words(corpus.ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows, width):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    for (doc_id, _), shingles, group in zip(
        rows, shingle_sets, corpus.find_components(len(rows), edges)
    ):
        component = corpus.min_non_null(rows[i][0] for i in group)
        yield doc_id, len(shingles), component, doc_id == component


def test_edge_cases_chains_and_threshold_match_brute_force(spark):
    chain_texts = [generate_text(5, 200)]
    for seed in range(12):
        chain_texts.append(replace_random_words(chain_texts[-1], seed, 3))
    words = [f"w{n}" for n in range(104)]
    threshold_rows = [
        (50, " ".join(words)),
        (51, " ".join(words[:84])),
        (52, " ".join(words[21:])),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(chain_texts), *threshold_rows]
    expected = list(brute_force_dedup(rows, 5))
    assert {(12, 196, 0, False), (51, 80, 50, False), (52, 79, 52, True)} <= set(
        expected
    )
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)).drop("row_key"), expected
    )


def test_splitting_sparse_cluster_into_blocks_preserves_connectivity(
    spark, as_if_large
):
    rows = [
        (n, replace_random_words(generate_text(1, 100), n, 1 + n % 9))
        for n in range(1, 200)
    ]
    rows += [(1000 + n, replace_random_words(text, n, 1)) for n, text in rows[::7]] + [
        (0, rows[7][1])
    ]
    rows += [(2000 + n, generate_text(2, 50)) for n in range(100)]
    result_df = find_near_duplicates(
        documents(spark, rows), MinHash(shingle_words=2, block_shingles=12_000)
    )
    assert_same_rows(result_df.drop("row_key"), brute_force_dedup(rows, 2))


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes(width):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["a b a b a b", "A a a"]
    for batch in (texts, ["a b"], [""]):
        sizes = [
            len(shingles) for shingles in compute_shingle_sets(pa.array(batch), width)
        ]
        assert sizes == [len(get_shingles(text, width)) for text in batch]


def test_signature_match_rate_approximates_jaccard_similarity():
    hasher = CirculantHasher(192, seed=0)
    rng = np.random.default_rng(1)
    hash_pools = rng.integers(2**64, size=(300, 500), dtype=np.uint64)
    matches = np.array(
        [
            hasher.signature(pool[:450]) == hasher.signature(pool[50:])
            for pool in hash_pools
        ]
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.reshape(300, 32, 6).all(axis=2).mean() == pytest.approx(
        0.8**6, abs=0.02
    )


def test_near_duplicate_groups_on_sample_data(spark, sample_data):
    data_dir = sample_data("sf0.01")
    result_df = near_duplicate_groups(spark, data_dir)
    corpus.assert_matches_statement(result_df, "near_duplicate_groups", data_dir)
