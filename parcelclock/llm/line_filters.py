"""Candidate filters for the line-level similarity join, used to prune lines that cannot match.

When the words of every line are sorted in the same global order, rarest first, two similar lines must
share a word in their prefixes (the prefix filter; Xiao et al., 2008). Candidates are pruned further by
length, by the number of words after the shared one (the positional filter) and by a parity bitmap of
their words (Sandes et al., 2020). No filter produces false negatives. Within a line, words are identified
by their 64-bit hashes; across lines, token collisions only add candidates.

These steps process every word in the corpus, so a line's words stay in one array and are hashed up front:
shuffling one row per word, or comparing words as strings, is several times more expensive.
"""

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    inline,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelclock.llm.spread import with_group_aggregates
from parcelclock.operators.ranking import get_top_n_per_group
from parcelclock.operators.skew import transform_with_skew_split
from parcelclock.session import settings

_COUNTER_BITS = 20
_COUNTERS = 2**_COUNTER_BITS
# By default, only 1/16 of the counters would fit in the hash aggregate's first-level (fast) hash map.
_AGG_HASH_MAP_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_COUNTER_BITS)
}


def build_log_frequency_table(texts: DataFrame) -> np.ndarray:
    """Return the log-scaled, corpus-wide word frequency of each hash bucket.

    The table has a fixed size, so each line can sort its words locally; joining every word to its
    count would shuffle the corpus twice. A rare word that collides with a common one sorts later
    than it should, which affects performance but never drops a match.
    """
    # Every task shuffles its own table of partial counts, so coalesce to one task per core.
    lines = _lines(texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism))
    words = lines.select(explode(split("text", " ")).alias("word")).filter(
        octet_length("word") > 0
    )
    with settings(texts.sparkSession, _AGG_HASH_MAP_CONF):
        bucket_counts = (
            words.groupBy(_counter_index(xxhash64("word")).alias("counter"))
            .count()
            .toArrow()
        )
    counts = np.zeros(_COUNTERS, np.int64)
    counts[bucket_counts["counter"].to_numpy()] = bucket_counts["count"].to_numpy()
    return (2 * np.log2(counts + 1)).astype(np.uint8)


def build_line_sketches(
    texts: DataFrame, log_freqs: np.ndarray, percent: int
) -> DataFrame:
    """Return the ``place``, size, prefix and parity bitmap of each non-blank line's first occurrence.

    A token holds a word's log frequency in its high bits and 32 bits of its hash in the low bits.
    Each word flips one of the line's 128 parity bits.
    """

    def to_token(word_hash: Column) -> Column:
        rank = shiftleft(col("rarity")[_counter_index(word_hash)].cast("long"), 32)
        # Spark sorts an array faster when its elements are non-nullable.
        return coalesce(rank.bitwiseOR(shiftrightunsigned(word_hash, 32)), lit(0))

    # A literal would bloat every query plan. A scalar subquery used only once is not copied into each row.
    lookup = texts.sparkSession.createDataFrame(
        pa.table({"rarity": [log_freqs.astype(np.int8)]})
    ).scalar()
    lines = _with_word_hashes(
        _deduplicate_exact_lines(_lines(texts).filter(ltrim("text") != ""))
    )
    prefix_length = F.expr(f"int(bigint(size(words)) * {100 - percent} div 100) + 1")
    return lines.withColumn("rarity", lookup).select(
        "place",
        F.size("words").alias("size"),
        F.slice(sort_array(transform("words", to_token)), 1, prefix_length).alias(
            "prefix"
        ),
        _parity_bitmap("low").alias("low_parity"),
        _parity_bitmap("high").alias("high_parity"),
    )


def filter_prefix_entries(lines: DataFrame, percent: int) -> DataFrame:
    """Return the prefix entries that pass the filters against at least one other entry (few do).

    ``rest`` counts the line's words from ``token`` onward, and ``crowd`` the entries returned for that token.
    A hot token would overload its task, so all of its entries are returned unfiltered.
    """
    exploded = lines.select("*", posexplode("prefix").alias("position", "token"))
    remaining_words = (col("size") - col("position")).alias("rest")
    return transform_with_skew_split(
        exploded.select(
            "token", "line", "size", remaining_words, "low_parity", "high_parity"
        ),
        "token",
        usual=lambda entries: _filter_entries_with_candidates(entries, percent),
        hot=lambda entries: with_group_aggregates(
            entries, "token", "line", crowd=(F.sum, lit(1))
        ),
    )


def entries_may_match(percent: int) -> Column:
    """Return ``may_match`` as a join condition between entries aliased ``a`` and ``b``."""
    hamming_distance = "bit_count(a.low_parity ^ b.low_parity) + bit_count(a.high_parity ^ b.high_parity)"
    exprs = ("a.size", "b.size", "least(a.rest, b.rest)", hamming_distance)
    return may_match(*(F.expr(expr).cast("long") for expr in exprs), percent)


def may_match(size, other_size, min_remaining, hamming_distance, percent: int):
    """Apply the length, positional and bitmap filters to two entries that share a token.

    Accepts numbers or columns. Similar sets overlap by at least percent / (100 + percent) of their
    combined size. If this is their first common word, the overlap cannot exceed the words remaining
    in either. Each differing parity bit implies a word that is in only one of the sets.
    """
    total_size = size + other_size
    return (
        ((100 + percent) * hamming_distance <= (100 - percent) * total_size)
        & (100 * size >= percent * other_size)
        & (100 * other_size >= percent * size)
        & ((100 + percent) * min_remaining >= percent * total_size)
    )


def normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace other than line feeds with spaces.

    Both splitting on a single character and searching bytes are faster than using a regex.
    """
    needs_replace = reduce(
        or_, (text.cast("binary").contains(lit(bytes([code]))) for code in b"\t\v\f\r")
    )
    return when(needs_replace, regexp_replace(text, r"[\x09\x0B-\x0D]", " ")).otherwise(
        text
    )


def _lines(texts: DataFrame) -> DataFrame:
    lines = posexplode(split(normalize_whitespace(col("text")), "\n")).alias(
        "number", "text"
    )
    return texts.select("row_key", lines).select(
        struct("row_key", "number").alias("place"), "text"
    )


def _deduplicate_exact_lines(lines: DataFrame) -> DataFrame:
    """Keep each line's first occurrence. Tasks deduplicate before the shuffle and sort by hash."""
    hashed = lines.withColumn("hash", xxhash64("text"))
    return get_top_n_per_group(hashed, ["hash", "text"], ["place"], 1, "copy").select(
        *lines.columns
    )


def _with_word_hashes(lines: DataFrame) -> DataFrame:
    """Hash each line's distinct words into ``words``, split into ``low`` (negative) and ``high`` (the rest).

    Sorting with a zero sentinel and slicing around it is faster than filtering twice.
    """
    hashes = transform(split("text", " "), lambda word: xxhash64(word))
    distinct = array_except(concat(hashes, array(lit(0))), array(xxhash64(lit(""))))
    sentinel_pos = array_position("hashes", 0).cast("int")
    hash_arrays = struct(
        array_remove("hashes", 0).alias("words"),
        F.slice("hashes", 1, sentinel_pos - 1).alias("low"),
        F.slice("hashes", sentinel_pos + 1, F.size("hashes")).alias("high"),
    )
    # As generator output the arrays are built with codegen, which does not apply inside transform().
    sorted_hashes = lines.select("place", sort_array(distinct).alias("hashes"))
    return sorted_hashes.select("place", inline(array(hash_arrays)))


def _parity_bitmap(hashes_col: str) -> Column:
    bit_masks = lit(np.int64(1) << np.arange(64))
    return aggregate(
        hashes_col,
        lit(0).cast("long"),
        lambda acc, x: acc.bitwiseXOR(bit_masks[x.bitwiseAND(63)]),
    )


def _filter_entries_with_candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Keep entries that have a candidate match. The semi join stops at the first, avoiding a pair explosion.

    A token's entries are bucketed by line size, and each pair is compared in the longer line's bucket. So an
    entry gets a join key (``seat``) for its own bucket and each higher one that the positional filter allows.
    """

    def bucket_key(size: Column) -> Column:
        return shiftleft("token", 16) + floor(sqrt(sqrt(size)) * (percent / 25))

    max_match_size = F.expr(
        f"greatest(size, bigint(rest) * {100 + percent} div {percent} - size)"
    )
    bucket_keys = explode(sequence(bucket_key(col("size")), bucket_key(max_match_size)))
    bucketed = entries.withColumn("seat", bucket_keys).drop("token")
    join_condition = (
        F.expr("a.seat = b.seat")
        & entries_may_match(percent)
        & F.expr("a.line != b.line")
    )
    matched = bucketed.alias("a").join(
        bucketed.alias("b").hint("merge"), join_condition, "semi"
    )
    candidates = matched.withColumn("token", shiftright("seat", 16)).select(
        *entries.columns
    )
    entries_per_token = count("*").over(Window.partitionBy("token"))
    return (
        candidates.repartition("token")
        .distinct()
        .withColumn("crowd", entries_per_token)
    )


def _counter_index(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(_COUNTERS - 1)
