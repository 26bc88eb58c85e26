"""Shared helpers for document operators: word patterns, row keys and filtering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from parcelclock.paths import Folder, SharedPath

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(str(SharedPath(spark, folder) / f"{name}.parquet"))


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a compact join key that identifies a row even if its ID is null or shared with another text."""
    # Keep the hash nullable to match its stored schema. Otherwise a join would cast it and shuffle again.
    text_hash = when(isnotnull("text"), xxhash64("text"))
    return struct("doc_id", text_hash.alias("text_hash"), *extra_cols)


def to_keyed_rows(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document as a ``row_key`` and a ``row`` struct, which avoids column name collisions."""
    return docs_df.select(
        row_key(*extra_cols).alias("row_key"), struct("*").alias("row")
    )


def filter_kept_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions_df``, deduplicated by ``row_key``."""
    kept_keys_df = decisions_df.filter("kept").select("row_key").distinct()
    return (
        to_keyed_rows(docs_df)
        .dropDuplicates(["row_key"])
        .join(kept_keys_df, "row_key")
        .select("row.*")
    )
