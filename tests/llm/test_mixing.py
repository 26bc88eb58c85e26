"""Test that source mixing meets its targets, limits repetition and reports accurate word counts."""

from collections import Counter

import numpy as np
import pytest

from parcelclock.llm.mixing import (
    MixPlan,
    mix_sources,
    permute_indices,
    allocate_budget,
)
from parcelclock.llm.queries import mixed_word_counts
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support.compare import assert_same_rows, to_sorted_rows

PLAN = MixPlan(budget=1.0, block_words=16, shard_blocks=100)
WEIGHTS = {"big": 2, "small": 50, None: 1}
SOURCES = ["big"] * 6 + ["small", None, None, "unweighted"]
ROWS = [
    (
        n,
        " \n".join(f"{n}:{position}" for position in range(n * n % 97)),
        SOURCES[n % 10],
    )
    for n in range(400)
]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, ROWS, "source string"), WEIGHTS, PLAN)


def test_redistributes_budget_above_source_cap():
    plan = MixPlan(budget=1.5)
    sizes = np.array([10, 100, 890, 0])
    assert allocate_budget(sizes, np.array([5.0, 1, 2, 1]), plan).tolist() == [
        20,
        200,
        1280,
        0,
    ]
    assert allocate_budget(sizes, np.array([1.0, 1, 0, 0]), plan).tolist() == [
        20,
        200,
        0,
        0,
    ]


@pytest.mark.parametrize("size", [1, 2, 5, 16, 1000])
def test_permute_indices_returns_key_dependent_permutation(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    perm_a, perm_b = (
        permute_indices(indices, sizes, np.full(size, key, np.uint64))
        for key in (1, 99)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(indices)
    assert size < 1000 or (
        (perm_a == perm_b).mean() < 0.02
        and abs(np.corrcoef(perm_a, indices)[0, 1]) < 0.1
    )


def test_sources_meet_targets_with_minimal_repetition(mix):
    rows = mix.taken().collect()
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.source] += row.taken
        epochs = row.target / row.source_size
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= np.ceil(epochs) * row.size
            <= 2 * row.size
        )
    assert words_by_source == {row.source: round(row.target) for row in rows}
    assert words_by_source["unweighted"] == 0 and words_by_source[
        "big"
    ] == pytest.approx(2 * words_by_source[None], abs=2)


def test_documents_and_blocks_contain_same_words(mix):
    docs_df = mix.documents()
    blocks = mix.blocks().collect()
    assert docs_df.columns == mix.docs.columns
    word_counts = Counter(
        word for row in docs_df.collect() for word in split_words(row.text)
    )
    assert word_counts == Counter(
        word for block in blocks for word in split_words(block.text)
    )
    words_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_by_doc == Counter(dict(to_sorted_rows(mix.taken(), "doc_id", "taken")))
    assert sum(len(split_words(block.text)) != 16 for block in blocks) <= 2 * len(
        WEIGHTS
    )


def test_shards_are_full_and_approximate_source_distribution(mix):
    slots = to_sorted_rows(mix.blocks(), "shard", "slot", "source")
    assert [slot[:2] for slot in slots] == [divmod(n, 100) for n in range(len(slots))]
    big_source_counts = Counter(shard for shard, _, source in slots if source == "big")
    counts = [big_source_counts[shard] for shard in range(len(slots) // 100)]
    mean = 100 * big_source_counts.total() / len(slots)
    assert 1 < np.std(counts) < 10 and max(abs(count - mean) for count in counts) < 25


def test_blocks_are_independent_of_partitioning(spark, mix, as_if_large):
    repartitioned_mix = mix_sources(
        documents(spark, ROWS[::-1], "source string").repartition(7), WEIGHTS, PLAN
    )
    assert_same_rows(repartitioned_mix.blocks(), mix.blocks())


def test_edge_case_rows_are_sampled_twice_in_full(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    mix = mix_sources(
        documents(spark, rows, "source string"), {None: 1}, MixPlan(budget=3)
    )
    expected_sizes = [
        (doc_id, len(split_words(text)), 2 * len(split_words(text)))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(mix.taken().select("doc_id", "size", "taken"), expected_sizes)
    expected = [row for row in rows if split_words(row[1])] * 2
    assert_same_rows(mix.documents().select("doc_id", "text", "source"), expected)


def test_empty_input_and_too_many_sources(spark):
    empty_mix = mix_sources(documents(spark, [], "source string"), WEIGHTS)
    assert (
        empty_mix.taken().count()
        == empty_mix.documents().count()
        == empty_mix.blocks().count()
        == 0
    )
    with pytest.raises(ValueError, match="over 2 sources"):
        mix_sources(
            documents(spark, ROWS, "source string"), WEIGHTS, MixPlan(most_sources=2)
        )


def test_mixed_word_counts_on_sample_data(spark, sample_data):
    result_df = mixed_word_counts(spark, sample_data("sf0.01"))
    source_totals = to_sorted_rows(
        result_df.groupBy("source", "source_size", "target").sum("size", "taken")
    )
    _, sizes, targets, summed_sizes, sampled_words = map(np.array, zip(*source_totals))
    assert (sizes == summed_sizes).all() and (sampled_words == np.rint(targets)).all()
    assert (
        targets.sum() == pytest.approx(1.5 * sizes.sum())
        and (targets <= 2 * sizes).all()
    )
    target_per_weight = targets / np.resize([5, 2, 1], len(targets))
    assert target_per_weight[targets < 2 * sizes] == pytest.approx(
        target_per_weight.max()
    )
