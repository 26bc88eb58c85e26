"""Test the line similarity join's filters against direct counts and a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col

from parcelclock.llm.line_filters import (
    build_line_sketches,
    may_match,
    filter_prefix_entries,
    build_log_frequency_table,
)
from parcelclock.operators.skew import HOT_KEY_ROWS
from parcelclock.session import settings
from tests.llm.corpus import replace_random_words, generate_text, split_words


def make_texts_df(spark, lines):
    return spark.createDataFrame(
        list(enumerate(lines)), "row_key long, text string"
    ).coalesce(2)


def make_sketches_df(spark, lines, percent=80):
    texts_df = make_texts_df(spark, lines)
    return build_line_sketches(
        texts_df, build_log_frequency_table(texts_df), percent
    ).withColumn("line", col("place.row_key"))


def test_counts_words_across_partitions(spark):
    log_frequencies = build_log_frequency_table(
        make_texts_df(spark, ["often\toften\n"] * 127 + ["often once", ""])
    )
    assert sorted(log_frequencies[np.flatnonzero(log_frequencies)]) == [2, 16]


def test_frequency_table_is_not_inlined_in_plan_or_rows(spark, capsys):
    make_sketches_df(spark, ["one line"]).explain()
    plan = capsys.readouterr().out
    assert "Subquery" in plan and " AS rarity" not in plan and len(plan) < 50_000


def test_distinguishes_words_differing_by_one_byte(spark):
    stems = ["x" * length for length in range(26)]
    variants = [
        stem[:position] + char + stem[position:]
        for stem in stems
        for position in range(26)
        for char in "xy\0é"
    ]
    lines = [" ".join(variants), "a\x0ba\x0cb\rb\x1fc\xa0d\x08e\x0ef"]
    sizes = {
        row.line: row.size for row in make_sketches_df(spark, [*lines, " \t"]).collect()
    }
    assert sizes == {
        line_id: len(set(split_words(line))) for line_id, line in enumerate(lines)
    }


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_prefix_filter_keeps_only_entries_with_candidate_match(spark, percent):
    rng = random.Random(percent)
    lines = [generate_text(n, rng.randint(1, 30), vocabulary=60) for n in range(300)]
    lines += [
        replace_random_words(generate_text(n % 3, 60 + n % 20), n, rng.randint(0, 9))
        for n in range(60)
    ]
    lines += [" ".join(reversed(line.split())) for line in lines[::20]]
    sketches_df = make_sketches_df(spark, lines, percent)
    entries_by_token = defaultdict(list)
    for row in sketches_df.collect():
        for position, token in enumerate(row.prefix):
            parity = row.high_parity % 2**64 << 64 | row.low_parity % 2**64
            entries_by_token[token].append(
                (row.line, row.size, row.size - position, parity)
            )
    expected = {
        (token, a[0])
        for token, entries in entries_by_token.items()
        for a, b in permutations(entries, 2)
        if may_match(a[1], b[1], min(a[2], b[2]), (a[3] ^ b[3]).bit_count(), percent)
    }
    bucket_sizes = Counter(token for token, _ in expected)
    actual = (
        filter_prefix_entries(sketches_df, percent)
        .select("token", "line", "crowd")
        .collect()
    )
    assert expected and sorted(actual) == sorted(
        (*entry, bucket_sizes[entry[0]]) for entry in expected
    )


def test_prefix_filter_keeps_all_entries_for_hot_token(spark):
    sketches_df = make_sketches_df(
        spark, ["again" + " " * n for n in range(40)] + ["alone"]
    )
    with settings(spark, {HOT_KEY_ROWS: "10"}):
        actual = (
            filter_prefix_entries(sketches_df, 80).select("line", "crowd").collect()
        )
    assert sorted(actual) == [(line, 40) for line in range(40)]
