"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Chunk boundaries depend on the content, so a passage yields the same chunks at any offset. Distinct
chunks are shuffled once to check for fingerprint collisions. After that, each document is represented
by its recipe: the list of its chunk fingerprints, about 1% of the document's size. Collisions are
resolved explicitly, so equal recipes guarantee equal bytes.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from parcelclock.llm.documents import row_key
from parcelclock.llm.spread import (
    repartition_small_input,
    salted_join,
    with_group_aggregates,
)
from parcelclock.paths import materialize, workspace

# A chunk can end after a period, a newline, or 256 characters without either.
_PHRASE_PATTERN = r"[^.\n]{0,255}(?s:.)"
_MAX_TO_MEAN_CHUNK_RATIO = 4


def find_exact_duplicates(
    docs: DataFrame,
    mean_phrases: int = 16,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept``, ``text_sha256`` (of the lowercased text) and ``row_key``. Null and empty texts form one
    group, and long texts are not truncated. Duplicate input rows are each counted and get the same
    result. A null id is kept only if its group has no other id.

    Args:
        mean_phrases: Average number of phrases per chunk.
        fingerprint: Hash function for chunks. Collisions do not affect the result.
    """
    lowercased_df = repartition_small_input(docs.select("doc_id", "text")).select(
        row_key().alias("row_key"),
        _ascii_lower(coalesce("text", lit(""))).alias("text"),
    )
    chunked_df = with_chunks(lowercased_df, mean_phrases)
    exploded_df = chunked_df.select(
        "row_key", posexplode_outer("chunks").alias("position", "chunk")
    )
    exploded_df = exploded_df.withColumn("fingerprint", fingerprint(col("chunk")))

    with workspace(docs.sparkSession) as store:
        distinct_chunks_df = exploded_df.select("fingerprint", "chunk").distinct()
        collisions_df = store(
            distinct_chunks_df.groupBy("fingerprint").count().filter("count > 1")
        )
        recipes_df = chunked_df.select(
            "row_key",
            sha2("text", 256).alias("text_sha256"),
            transform("chunks", lambda chunk: fingerprint(chunk)).alias("recipe"),
        )
        if not collisions_df.isEmpty():
            recipes_df = _resolve_fingerprint_collisions(
                recipes_df,
                store(exploded_df.join(collisions_df, "fingerprint", "semi")),
            )
        grouped_df = with_group_aggregates(
            store(recipes_df.withColumn("row", monotonically_increasing_id())),
            "recipe",
            salt_by="row",
            keep_id=(F.max, "row_key.doc_id"),
            group_size=(F.sum, lit(1)),
        )
        is_kept = col("row_key.doc_id").eqNullSafe(col("keep_id")).alias("kept")
        columns = [
            "row_key.doc_id",
            "keep_id",
            "group_size",
            is_kept,
            "text_sha256",
            "row_key",
        ]
        return materialize(grouped_df.select(columns), "exact-duplicates")


def with_chunks(texts_df: DataFrame, mean_phrases: int) -> DataFrame:
    """Add a ``chunks`` array that concatenates back to ``text``. Empty text yields one empty chunk.

    A chunk ends after a phrase whose hash is divisible by ``mean_phrases``, or at the maximum length.
    """
    phrases = col("phrases")
    starts = col("starts")
    num_phrases = greatest(size(phrases), lit(1))
    max_phrases = _MAX_TO_MEAN_CHUNK_RATIO * mean_phrases

    def is_chunk_start(i: Column) -> Column:
        return (i == 0) | (F.hash(get(phrases, i - 1)) % mean_phrases == 0)

    def build_chunks(start: Column, index: Column) -> Column:
        last = coalesce(get(starts, index + 1), num_phrases) - 1
        offsets = sequence(start, last, lit(max_phrases))
        return transform(
            offsets,
            lambda first: concat_phrases(first, least(first + max_phrases - 1, last)),
        )

    def concat_phrases(first: Column, last: Column) -> Column:
        # slice() would copy all of a long text's phrases for each of its chunks.
        return concat_ws(
            "", transform(sequence(first, last), lambda i: get(phrases, i))
        )

    return (
        texts_df.withColumn(
            "phrases", regexp_extract_all("text", lit(_PHRASE_PATTERN), 0)
        )
        .withColumn(
            "starts", F.filter(sequence(lit(0), num_phrases - 1), is_chunk_start)
        )
        .withColumn("chunks", flatten(transform(starts, build_chunks)))
        .drop("phrases", "starts")
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. lower() is much faster than translate(), but also changes non-ASCII letters."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def _resolve_fingerprint_collisions(
    recipes_df: DataFrame, colliding_chunks_df: DataFrame
) -> DataFrame:
    """Assign variant numbers to distinct chunks that share a fingerprint and add them to the recipes."""
    fingerprint_window = Window.partitionBy("fingerprint").orderBy("chunk")
    variants_df = colliding_chunks_df.select("fingerprint", "chunk").distinct()
    variants_df = variants_df.select(
        "chunk", row_number().over(fingerprint_window).alias("variant")
    )
    doc_variants_df = (
        salted_join(colliding_chunks_df, variants_df, "chunk", salt_by="row_key")
        .groupBy("row_key")
        .agg(sort_array(collect_set(struct("position", "variant"))).alias("variants"))
    )
    joined_df = recipes_df.join(doc_variants_df, "row_key", "left")
    return joined_df.withColumn("recipe", struct("recipe", "variants")).drop("variants")
