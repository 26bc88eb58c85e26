"""Remove near-duplicate lines using an exact set-similarity join.

Identical lines are deduplicated first, so only the first occurrence enters the join. Candidate pairs
must pass the prefix, positional and length filters in ``line_filters``, and are then verified against
their actual word sets.

One earlier match is enough to remove a line, so a large group of similar lines is never expanded into
all its pairs. Candidates are checked in rounds of increasing size, and only lines that are still
unmatched are probed in the next round.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelclock.llm.documents import WORD_PATTERN, row_key, text_or_empty
from parcelclock.llm.line_filters import (
    entries_may_match,
    build_line_sketches,
    filter_prefix_entries,
    build_log_frequency_table,
    normalize_whitespace,
)
from parcelclock.llm.spread import repartition_small_input
from parcelclock.operators.ranking import get_top_n_per_group
from parcelclock.operators.skew import get_shuffle_partitions
from parcelclock.paths import Store, materialize, workspace

# Growth factor of the candidate count per round, and the maximum number of candidates per join key.
_WAVE_GROWTH = 8
_PARTNERS_PER_KEY = 4096
# Number of a line's candidates verified in a single task.
_PARTNERS_PER_SALT = 32


def dedup_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove lines whose word set has at least ``percent``% Jaccard similarity with an earlier line's.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position. Words are
    compared verbatim. An earlier line counts as a match even if it is also removed. Blank lines are kept.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and
    ``removed_lines`` (zero-based positions). Null text stays null and has no lines; long texts and
    lines are not truncated. Duplicate rows are treated as one document and get the same result.
    Different texts with the same id are ordered by their hash.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"a similarity of {percent}% is not above 0 and at most 100")
    texts_df = docs.select(row_key().alias("row_key"), "text")
    with workspace(docs.sparkSession) as store:
        repartitioned_df = repartition_small_input(
            texts_df.withColumn("text", text_or_empty())
        )
        sketches_df = build_line_sketches(
            repartitioned_df, build_log_frequency_table(repartitioned_df), percent
        )
        distinct_lines_df = store(
            sketches_df.withColumn("line", monotonically_increasing_id())
        )
        matched_df = _find_near_duplicate_lines(
            filter_prefix_entries(distinct_lines_df, percent),
            distinct_lines_df,
            texts_df,
            percent,
            store,
        )
        unique_positions_df = materialize(
            _collect_unique_line_numbers(distinct_lines_df, matched_df), "novel-lines"
        )
    return _keep_unique_and_blank_lines(
        texts_df.join(unique_positions_df, "row_key", "left")
    )


def _distinct_words(line: Column) -> Column:
    return array_except(split(normalize_whitespace(line), " "), array(lit("")))


def _find_near_duplicate_lines(
    entries_df: DataFrame,
    distinct_lines_df: DataFrame,
    texts_df: DataFrame,
    percent: int,
    store: Store,
) -> DataFrame:
    """Return the location (``place``) of each line that is a near duplicate of an earlier line."""
    located_entries_df = entries_df.join(
        distinct_lines_df.select("line", "place"), "line"
    )
    entries_df = store(
        located_entries_df.withColumn("turn", pmod(xxhash64("line"), "crowd"))
    )
    locations_df = entries_df.groupBy("line", "place").agg(
        F.max("crowd").alias("crowd")
    )
    words_df = store(_fetch_line_words(locations_df, texts_df))
    max_group_size = entries_df.agg(F.max("crowd")).first()[0] or 0

    matched_df = entries_df.select("line").limit(0)
    start, end = 0, _WAVE_GROWTH
    while start < max_group_size:
        entries_df, words_df = (
            df.filter(col("crowd") > start) for df in (entries_df, words_df)
        )
        pairs_df = _generate_candidate_pairs(
            entries_df.join(matched_df, "line", "anti"), entries_df, start, end, percent
        )
        matched_df = matched_df.union(
            store(_verify_candidate_pairs(store(pairs_df), words_df, percent))
        )
        start, end = end, end * _WAVE_GROWTH
    return locations_df.join(matched_df, "line", "semi").select("place")


def _fetch_line_words(locations_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return the distinct ``words`` of each requested line and their count (``size``).

    Words are concatenated because a string shuffles faster than an array. Each document is split only
    once, regardless of how many of its lines are requested.
    """
    requested_df = locations_df.groupBy("place.row_key").agg(
        collect_list(struct(*locations_df.columns)).alias("wanted")
    )
    lines = explode(array(split("text", "\n"))).alias("lines")
    split_df = texts_df.join(requested_df, "row_key").select("wanted", lines)
    lines_with_text = transform(
        "wanted",
        lambda entry: entry.withField("text", get("lines", entry.place.number)),
    )
    line_texts_df = (
        split_df.select(inline(lines_with_text))
        .select("line", "crowd", "text")
        .distinct()
    )
    word_sets_df = line_texts_df.select(
        "line", "crowd", _distinct_words(col("text")).alias("words")
    )
    return word_sets_df.withColumns(
        {"size": size("words"), "words": concat_ws(" ", "words")}
    )


def _generate_candidate_pairs(
    unmatched_df: DataFrame, entries_df: DataFrame, start: int, end: int, percent: int
) -> DataFrame:
    """Pair each unmatched ``line`` with ``earlier`` candidates whose ``turn`` is in ``[start, end)``.

    Within a token group, candidates are bucketed by ``part`` and unmatched lines by ``lane``, and every
    ``part`` is joined with every ``lane``. The ``lane`` buckets grow each round, so the replicated
    candidates never exceed the group size.
    """
    probe_bucket_size = end * _WAVE_GROWTH
    candidates_df = (
        entries_df.filter(col("turn").between(start, end - 1))
        .withColumn("part", expr(f"turn div {_PARTNERS_PER_KEY}"))
        .withColumn(
            "lane", explode(expr(f"sequence(0, (crowd - 1) div {probe_bucket_size})"))
        )
    )
    last_part = expr(f"(least(crowd, {end}) - 1) div {_PARTNERS_PER_KEY}")
    probes_df = unmatched_df.withColumn(
        "lane", expr(f"turn div {probe_bucket_size}")
    ).withColumn("part", explode(sequence(lit(start // _PARTNERS_PER_KEY), last_part)))
    join_condition = expr(
        "a.token = b.token AND a.part = b.part AND a.lane = b.lane AND b.place < a.place"
    )
    pairs_df = probes_df.alias("a").join(
        candidates_df.alias("b"), entries_may_match(percent) & join_condition
    )
    salt = expr(f"a.lane + b.turn div {_PARTNERS_PER_SALT}") % get_shuffle_partitions(
        entries_df.sparkSession
    )
    return pairs_df.groupBy("a.line", col("b.line").alias("earlier")).agg(
        F.max(salt).alias("salt")
    )


def _verify_candidate_pairs(
    pairs_df: DataFrame, words_df: DataFrame, percent: int
) -> DataFrame:
    """Return the lines that meet the Jaccard threshold with at least one earlier candidate.

    Either side of the join may be skewed, so a line's words are replicated to each ``salt`` of its pairs.
    """
    salted_keys_df = pairs_df.select(
        explode(array("line", "earlier")).alias("line"), "salt"
    ).distinct()
    salted_words_df = salted_keys_df.join(words_df, "line").select(
        "line", "salt", "size", "words"
    )
    intersection_size = size(
        array_intersect(split("words", " "), split("earlier_words", " "))
    ).cast("long")
    total_size = col("size").cast("long") + col("earlier_size")
    return (
        pairs_df.join(
            salted_words_df.toDF("earlier", "salt", "earlier_size", "earlier_words"),
            ["earlier", "salt"],
        )
        .join(salted_words_df, ["line", "salt"])
        .filter((100 + percent) * intersection_size >= percent * total_size)
        .select("line")
        .distinct()
    )


def _collect_unique_line_numbers(
    distinct_lines_df: DataFrame, matched_df: DataFrame
) -> DataFrame:
    """Collect, per ``row_key``, the positions of first occurrences that match no earlier line.

    A document's lines are spread across partitions, so they are co-located before any list is built.
    """
    removed_df = matched_df.select("place.row_key", col("place.number").alias("gone"))
    positions_df = distinct_lines_df.select("place.*").unionByName(
        removed_df, allowMissingColumns=True
    )
    unique_positions = array_except(collect_list("number"), collect_list("gone"))
    repartitioned_df = positions_df.withColumn("hash", xxhash64("row_key")).repartition(
        "hash"
    )
    return (
        repartitioned_df.groupBy("hash", "row_key")
        .agg(unique_positions.alias("novel"))
        .drop("hash")
    )


def _keep_unique_and_blank_lines(texts_df: DataFrame) -> DataFrame:
    positions = sequence(lit(0), array_size("lines") - 1)
    non_unique_positions = array_except(positions, coalesce("novel", array()))
    removed_positions = F.filter(
        non_unique_positions, lambda i: get("lines", i).rlike(WORD_PATTERN)
    )
    split_df = texts_df.withColumn("lines", split("text", "\n"))
    split_df = split_df.withColumn(
        "removed_lines", coalesce(removed_positions, array())
    )
    retained_positions = array_except(positions, "removed_lines")
    deduplicated_text = array_join(
        transform(retained_positions, lambda i: get("lines", i)), "\n"
    )
    return split_df.select(
        "row_key.doc_id",
        when(size("removed_lines") == 0, col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )
