"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelclock.specs import get_spec_sql
from tests.support.compare import assert_same_rows

# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = """row row_key salt node digest blob path size words lines line place chunks recipe kept
    score spans shard start ids block number name document count""".split()


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, ...) rows, adding columns that test for name collisions."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_clashing_columns(spark.createDataFrame(list(rows), schema).coalesce(2))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CLASHING_COLUMNS})


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, about 10% of them followed by a period."""
    rng = random.Random(seed)
    return " ".join(
        f"{_number_to_word(rng.randrange(vocabulary))}{'.' * (rng.random() < 0.1)}"
        for _ in range(num_words)
    )


def _number_to_word(number: int) -> str:
    return "".join(
        "ta re mi so lu ne ko vi pe du".split()[int(digit)] for digit in str(number)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{_number_to_word(rng.randrange(10**6))}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def assert_matches_statement(result: DataFrame, name: str, folder: Path) -> None:
    """Assert that the result's columns and rows match the named SQL spec run on the folder's corpus."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder / table}.parquet'"
            )
        expected = connection.execute(get_spec_sql(name))
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(result, expected.fetchall())


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "Word"),
    (904, "word"),
    (905, "É 😀 no break\x0bvertical\x1cfile"),
    (906, "é 😀 no break\x0bvertical\x1cfile"),
    (907, generate_text(907, 40)),
    (907, generate_text(907, 40)),
    (908, generate_text(1908, 40)),
    (908, generate_text(2908, 40)),
    (None, generate_text(909, 40)),
    (None, generate_text(910, 40)),
    (-910, generate_text(910, 40)),
    (911, generate_text(911, 60_000)),
    (912, generate_text(911, 60_000) + " more"),
    (913, "z" * 200_000),
]
