"""Unions of sources that hold the same data under different column names and types."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from parcelclock.functions import ColumnOrName, to_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_schema(
    schema: str, *branches: tuple[DataFrame, Mapping[str, ColumnOrName]]
) -> DataFrame:
    """Cast each branch to the given schema and union the results, keeping duplicates.

    Each branch is a DataFrame and a mapping of expressions for the columns it does not have by
    name. Casting must come first: otherwise Spark coerces a union of numeric and string IDs to
    numbers, and fails on the first non-numeric ID.
    """
    fields = StructType.fromDDL(schema).fields
    return union_all(
        df.select(
            [
                to_column(column_mapping.get(f.name, f.name))
                .cast(f.dataType)
                .alias(f.name)
                for f in fields
            ]
        )
        for df, column_mapping in branches
    )
