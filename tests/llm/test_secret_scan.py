"""Test secret spans against reference Python regexes, and incremental scanning with the ledger."""

import hashlib
import random
import re

import pytest

from parcelclock.llm.documents import read_table
from parcelclock.llm.queries import secret_findings
from parcelclock.llm.secret_scan import BASE_RULES, ScanLedger, Rule, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_same_rows, get_physical_plan, to_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

# All credentials in this file are fake test values.
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "Passwd",
    "ſecret",
    ":",
    " = ",
    "'",
    "abc",
    "😀",
    "AKIA",
    "Q7" * 4,
    "\n",
]
TEXT_FRAGMENTS += ["0123456789ab", "token:", " "]


def find_reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans_by_path(findings_df):
    return [
        (*row.path, [tuple(span) for span in row.spans])
        for row in findings_df.collect()
    ]


def test_spans_match_reference_regexes(spark, as_if_large):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=150))) for n in range(300)]
    rows += [*EDGE_CASE_ROWS, rows[0], (400, rows[0][1]), (401, "token:token:abcdefg")]
    rows += [(402, generate_text(1, 50_000) + " secret=abcdef" * 3000)]
    expected = [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    findings_df = scan_secrets(documents(spark, rows), rules=BASE_RULES)
    assert_same_rows(collect_spans_by_path(findings_df), expected)
    assert "Python" not in get_physical_plan(findings_df)


def test_detects_private_keys_jwts_and_url_passwords(spark):
    texts = [
        "-----BEGIN RSA PRIVATE KEY-----",
        "eyJaaaaaaaa.bbbbbbbb.cccccccc",
        "db://me:pw@host",
    ]
    assert sorted(
        collect_spans_by_path(scan_secrets(documents(spark, list(enumerate(texts)))))
    ) == [
        (0, [("private_key", 0, 31)]),
        (1, [("web_token", 0, 29)]),
        (2, [("url_password", 2, 11)]),
    ]


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger = ScanLedger(spark, tmp_path)

    def scan(rows, rules):
        files_df = spark.createDataFrame(rows, "path string, version int, text string")
        findings = sorted(
            collect_spans_by_path(
                scan_secrets(files_df, ["path", "version"], ledger, rules)
            )
        )
        return findings, sum(len(row.rules) for row in ledger.scanned().collect())

    pin_rule = Rule("pin", "[0-9]{4}")
    key_rule = Rule("key", "KEY")
    history = [("a", 1, "pin 12345"), ("a", 2, "none"), ("b", 1, "pin 12345")]
    pin_spans = [("pin", 4, 8)]
    assert scan(history, [pin_rule, key_rule]) == (
        [("a", 1, pin_spans), ("a", 2, []), ("b", 1, pin_spans)],
        4,
    )

    reverted_and_new = [("a", 3, "pin 12345"), ("c", 1, "KEY")]
    assert scan(reverted_and_new, [pin_rule, key_rule]) == (
        [("a", 3, pin_spans), ("c", 1, [("key", 0, 3)])],
        6,
    )
    assert scan(history + reverted_and_new, [pin_rule, key_rule])[1] == 6
    assert scan(history[:1], [Rule("pin", "[0-9]{5}"), key_rule]) == (
        [("a", 1, [("pin", 4, 9)])],
        7,
    )


def test_interrupted_scan_is_retried_on_next_run(spark, tmp_path, monkeypatch):
    ledger = ScanLedger(spark, tmp_path)
    docs_df = documents(spark, [(1, "token=abcdef")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(type(ledger.folder), "write_text", lambda *_: 1 / 0)
        scan_secrets(docs_df, ledger=ledger)
    assert ledger.scanned().count() == 0
    assert collect_spans_by_path(scan_secrets(docs_df, ledger=ledger)) == [
        (1, [("assign", 0, 12)])
    ]


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).count() == 0


def test_secret_findings_on_sample_data(spark, sample_data):
    data_dir, expected = sample_data("sf0.01"), []
    for doc_id, text in to_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(secret_findings(spark, data_dir), expected)
