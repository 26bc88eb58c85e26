"""Test the PII patterns and network against reference implementations, and the tagger on unseen text.

All personal data in this file is synthetic.
"""

import hashlib
import random
import re
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from parcelclock.llm.documents import read_table
from parcelclock.llm.pii import network
from parcelclock.llm.pii.detect import (
    find_personal_data,
    mask_spans,
    train_tagger_on_documents,
)
from parcelclock.llm.pii.examples import generate_synthetic_examples
from parcelclock.llm.pii.patterns import BASE_KINDS, passes_luhn, find_pattern_spans
from parcelclock.llm.queries import personal_data_findings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_same_rows, to_sorted_rows


def extract_digits(text):
    return list(map(int, re.findall("[0-9]", text)))


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(extract_digits(text)) <= 15),
]


def plain_spans(text):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (BASE_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger_on_documents(
        documents(
            spark, [*((n, generate_text(n, 80)) for n in range(200)), *EDGE_CASE_ROWS]
        )
    )


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"....  -+@_(é😀a",
        "1",
        "25",
        "256",
        "007",
        "4111",
        ".7",
        ".25",
        "b.c",
    ]
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(3000)] + [
        "a@b.c_d@e.f"
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(BASE_KINDS)
    assert find_pattern_spans(pa.array(texts)) == expected
    assert passes_luhn(extract_digits("79927398713")) and not passes_luhn(
        extract_digits("79927398710")
    )


def test_patterns_do_not_hang_on_long_character_runs():
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6 + ".1",
        "+1" + " " * 10**6,
        "9" * 9000 + ".1.1.1",
    ]
    assert find_pattern_spans(pa.array(texts)) == [[]] * 4


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = network.initialize_weights(5, 3, 2, 4, rng)
    weights = network.Weights(
        *(rng.normal(0, 0.5, array.shape) for array in initial_weights)
    )
    batch = rng.integers(5, size=(6, 3)), rng.integers(3, size=(6, 3))
    loss, gradients = network.compute_loss_and_gradients(weights, *batch)
    for array, gradient in zip(weights, gradients):
        for index in np.ndindex(array.shape):
            array[index] += 1e-6
            numerical_gradient = (
                network.compute_loss_and_gradients(weights, *batch)[0] - loss
            ) / 1e-6
            array[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_decoding_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3, 200))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += np.linspace(0, 9, 200)
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = (
        scores[np.arange(5), paths].sum(1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(1)[:, None]
    )
    assert (
        network.decode_tags(scores, transitions).T == paths[path_scores.argmax(axis=0)]
    ).all()


def test_tagger_predicts_exact_spans_for_unseen_values(tagger):
    examples = generate_synthetic_examples(
        [generate_text(n, 80) for n in range(500, 600)], count=2000, seed=1
    )
    predictions = tagger.spans([text for text, _ in examples])
    assert (
        np.mean(
            [
                spans == list(expected)
                for spans, (_, expected) in zip(predictions, examples)
            ]
        )
        > 0.98
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    prefixes = [
        generate_text(1, 200)[:length] + " "
        for length in range(tagger.core - 30, tagger.core + 5)
    ]
    predictions = tagger.spans(
        [f"{prefix}4000 1111 2222 3334 {generate_text(2, 50)}" for prefix in prefixes]
    )
    assert predictions == [
        [("card", len(prefix), len(prefix) + 19)] for prefix in prefixes
    ]


def test_adjacent_values_are_masked_separately(spark, tagger):
    values = {
        "[PHONE]": "+1 (202) 555-0142",
        "[CARD]": "4111111111111111",
        "[IP]": "192.0.2.17",
    }
    pairs = list(permutations(values, 2))
    rows = [
        (n, f"{generate_text(n, 9)} {values[a]} {values[b]} {generate_text(n, 5)}")
        for n, (a, b) in enumerate(pairs)
    ]
    masked_df = mask_spans(find_personal_data(documents(spark, rows), tagger))
    assert to_sorted_rows(masked_df, "doc_id", "text") == [
        (n, f"{generate_text(n, 9)} {a} {b} {generate_text(n, 5)}")
        for n, (a, b) in enumerate(pairs)
    ]


def test_masks_pii_and_leaves_edge_case_rows_unchanged(spark, tagger):
    prefix = generate_text(1, 30_000) + " 😀"
    pii_text = f"{prefix} ta.re@example.com mi (202) 555-0142 so tare[at]lune[dot]org\n10.0.0.1"
    findings_df = find_personal_data(
        documents(spark, [*EDGE_CASE_ROWS, (1, pii_text)]), tagger
    )
    assert findings_df.filter("doc_id = 1").select("spans.learned").first()[0] == [
        False,
        True,
        True,
        False,
    ]
    expected = [*EDGE_CASE_ROWS, (1, f"{prefix} [EMAIL] mi [PHONE] so [EMAIL]\n[IP]")]
    assert_same_rows(mask_spans(findings_df).select("doc_id", "text"), expected)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        find_personal_data(empty_df, train_tagger_on_documents(empty_df)).count() == 0
    )


def test_personal_data_findings_on_sample_data(spark, sample_data):
    data_dir = sample_data("sf0.01")
    texts = dict(
        to_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    findings = personal_data_findings(spark, data_dir).collect()
    assert len(findings) == len(texts)
    for doc_id, *counts, digest, spans in findings:
        reference_spans = [
            ":".join(map(str, span)) for span in plain_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in reference_spans)
            for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(reference_spans).encode()).hexdigest()
        assert set(reference_spans) <= set(spans.split(",")) and (
            not spans or re.search("[0-9@]", texts[doc_id])
        )
