"""Generate labelled PII examples by inserting synthetic values into passages of an unlabelled corpus.

The synthetic values include formats that the regex patterns miss, such as national phone numbers,
mistyped card numbers and obfuscated email addresses. Dates, prices, versions and hashes are inserted
as unlabelled hard negatives, so that the tagger does not classify every number as PII.
"""

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from parcelclock.llm.documents import text_or_empty
from parcelclock.llm.pii.patterns import Span, find_pattern_spans
from parcelclock.llm.pii.tagger import Example

# Template placeholders: # is a digit, ^ a non-zero digit, ~ a hexadecimal digit, {byte} a number
# up to 255, {name} a word from the corpus and {top} a top-level domain.
_PII_TEMPLATES = {
    "email": (
        "{name}@{name}.{top}",
        "{name}.{name}@{name}.{top}",
        "{name}##@{name}.{name}.{top}",
        "{name}.##@{name}#.{name}.{top}",
        "{name}_{name}@{name}-{name}.{top}",
        "{name}[at]{name}[dot]{top}",
        "{name} [at] {name} [dot] {top}",
        "{name}(at){name}.{top}",
    ),
    "ip": ("{byte}.{byte}.{byte}.{byte}",) * 3
    + ("~~~~:~~~:~~~~::~~~~:~~", "~~~~:" * 7 + "~~~~"),
    "card": (
        "^###############",
        "^### #### #### ####",
        "^###-####-####-####",
        "^### ###### #####",
    ),
    "phone": (
        "+^ (^##) ###-####",
        "+^# ## #### ####",
        "+^##########",
        "(^##) ###-####",
        "^##-###-####",
        "^##.###.####",
        "0^ ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
}
_NON_PII_TEMPLATES = (
    *(
        "^",
        "^#",
        "^##",
        "19##",
        "20##",
        "^####",
        "^#####",
        "^,###",
        "^#,###,###",
        "(20##)",
        "[^#]",
    ),
    *(
        "20##-0^-1#",
        "1#/0^/20##",
        "1#.0^.20##",
        "1#:##",
        "1#:##:##",
        "19##-20##",
        "^#-^#",
    ),
    *("^.#", "^.#.", "^.#.#", "v^.##.#", "$^#.##", "^#.#%", "+^#", "-^.##", "0.#####"),
    *(
        "~" * 8,
        "~" * 32,
        '{name} = "' + "~" * 40 + '"',
        "@{name}",
        "{name}#",
        "{name}_##",
    ),
    *("https://{name}.{top}/{name}/###", "www.{name}.{top}", "({name})", "[{name}]"),
    *(
        "{name}.{name}",
        "{name}.{top}",
        "{name},{name}",
        "{name}-{name}",
        "{name} at {name}.{name}",
    ),
)
_KINDS = (*_PII_TEMPLATES, "email", "phone")
# Contact details often appear in lists, where the patterns merge adjacent numbers and miss both.
_EXTRA_VALUE_PROBABILITY = 0.3
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
_PLACEHOLDER_CHARACTERS = {
    "#": string.digits,
    "^": string.digits[1:],
    "~": string.hexdigits[:16],
}


def sample_passages(
    docs: DataFrame, max_passages: int = 2000, max_length: int = 300
) -> list[str]:
    """Sample up to ``max_passages`` passages of up to ``max_length`` characters, by text hash."""
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "order", xxhash64("text")
    )
    # Downsample first so that each task does not return a full-size sample of its own.
    texts = texts.filter(
        pmod("order", lit(max(docs.count() // (2 * max_passages), 1))) == 0
    )
    start = 1 + pmod("order", greatest(length("text") - max_length, lit(1))).cast("int")
    passages = texts.select(
        "order", substring("text", start, lit(max_length)).alias("passage")
    )
    return [row.passage for row in passages.orderBy("order").take(max_passages)]


def generate_synthetic_examples(
    passages: Sequence[str], count: int = 12_000, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, each a few context words followed by one or more synthetic values."""
    rng = random.Random(seed)
    words = _extract_non_pii_words(passages) + [
        _random_word(rng) for _ in range(max(len(passages), 500))
    ]
    names = [
        name for word in words if (name := re.sub("[^a-z]", "", word.lower())[:12])
    ]
    examples = []
    for _ in range(count):
        start = rng.randrange(len(words))
        prefix = " ".join(words[start : start + rng.choice((1, 2, 3, 5, 16))])
        prefix += rng.choices(
            (" ", "\n", ": ", ' "', " <", " " * 30), (24, 2, 1, 1, 1, 1)
        )[0]
        text, spans = _append_synthetic_value(
            (prefix, []), rng.choice((*_KINDS, *[None] * 6)), names, rng
        )
        while spans and rng.random() < _EXTRA_VALUE_PROBABILITY:
            text += rng.choices((" ", ", ", "\n"), (8, 1, 1))[0]
            text, spans = _append_synthetic_value(
                (text, spans), rng.choice((*_KINDS, None)), names, rng
            )
        suffix = rng.choices(
            ("", ".", ",", _random_punctuation(rng), " " * 30), (18, 4, 3, 4, 1)
        )[0]
        examples.append((text + suffix, spans))
    return examples


def _append_synthetic_value(
    example: Example, kind: str | None, names: Sequence[str], rng: random.Random
) -> Example:
    """Append a labelled PII value, or an unlabelled non-PII value if ``kind`` is None."""
    text, spans = example
    value = _fill_template(
        rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)), names, rng
    )
    if not kind and rng.random() < 0.25:
        value = _random_word(rng)
    new_text = text + (value.upper() if rng.random() < 0.1 else value)
    return new_text, [*spans, Span(kind, len(text), len(new_text))] if kind else spans


def _extract_non_pii_words(passages: Sequence[str]) -> list[str]:
    """Split passages into words, excluding potential PII that would be mislabelled as negative."""
    spans_by_passage = find_pattern_spans(pa.array(passages, pa.string()))
    clean_text = " ".join(
        passage for passage, spans in zip(passages, spans_by_passage) if not spans
    )
    return [
        word
        for word in clean_text.split(" ")
        if word and not re.search(r"@|\d{3}", word)
    ]


def _fill_template(template: str, names: Sequence[str], rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "{byte}":
            return str(rng.randrange(rng.choice((10, 256, 256))))
        return rng.choice(
            {"{name}": names, "{top}": _TOP_LEVEL_DOMAINS, **_PLACEHOLDER_CHARACTERS}[
                match[0]
            ]
        )

    return re.sub(r"[#^~]|\{\w+\}", fill_placeholder, template)


def _random_word(rng: random.Random) -> str:
    """Generate a random word, so that training covers characters missing from the passages."""
    letters = rng.choice(
        (string.ascii_lowercase,) * 4 + (string.ascii_letters, "äéñабв語")
    )
    word = "".join(rng.choices(letters, k=rng.randint(1, rng.choice((8, 8, 30)))))
    return word + _random_punctuation(rng) * (rng.random() < 0.4)


def _random_punctuation(rng: random.Random) -> str:
    return rng.choice(string.punctuation + "\t\r\n") * rng.randint(1, 3)
