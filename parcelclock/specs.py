"""Reference DuckDB SQL specifying the result of each exact query for the default date.

The statements live in the ``sql`` folder next to each query's code. They are written for clarity
rather than scale, and the tests check the Spark results against them. A statement can reference
another as a table by its file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_spec(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_statements()


def get_spec_sql(name: str) -> str:
    """Return the named statement, ready to run against views named after the input tables."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Return the statement with the named statements it references inlined as CTEs."""
    statements = _load_statements()
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in statements and table not in ctes:
                add_cte(table, statements[table])
        ctes[name] = f"{name} AS (\n{sql})"

    add_cte("final_rows", statement)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM final_rows"
