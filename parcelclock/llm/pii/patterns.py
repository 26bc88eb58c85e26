"""High-precision PII detection using regular expressions and digit validation."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``KINDS``."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used for card numbers."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


class _Rule(NamedTuple):
    """A detection rule. ``clue`` is a fast prefilter regex that occurs in every full match."""

    clue: str
    pattern: str
    holds: Callable[[str], bool]


# A match that fails at the start of a run fails throughout it, so (*SKIP) skips the run to stay linear.
_RULES = {
    "email": _Rule(
        "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool
    ),
    "ip": _Rule(r"\.[0-9]", r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip_address),
    "card": _Rule(
        "[0-9][ -]?[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        lambda text: 12 <= len(digits := _extract_digits(text)) <= 19
        and passes_luhn(digits),
    ),
    "phone": _Rule(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return, per text, each rule's leftmost non-overlapping matches that pass validation."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, rule in _RULES.items():
        pattern = regex.compile(rule.pattern)
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.clue)).tolist():
            matches = pattern.finditer(texts[row].as_py())
            spans[row] += [
                Span(kind, *match.span()) for match in matches if rule.holds(match[0])
            ]
    return [sort_spans(text_spans) for text_spans in spans]
