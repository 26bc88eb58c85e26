"""Queries that run the operators with production settings on a folder of tables.

The folder contains ``documents`` (doc_id, text, source and other columns), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from parcelclock.llm.documents import read_table
from parcelclock.llm.exact_dedup import find_exact_duplicates
from parcelclock.llm.html_text import extract_main_text
from parcelclock.llm.lattice import find_near_duplicate_vectors
from parcelclock.llm.line_dedup import dedup_lines
from parcelclock.llm.minhash import MinHash, find_near_duplicates
from parcelclock.llm.mixing import Mix, MixPlan, mix_sources
from parcelclock.llm.packing import pack_documents
from parcelclock.llm.pii.detect import find_personal_data, train_tagger_on_documents
from parcelclock.llm.pii.patterns import BASE_KINDS
from parcelclock.llm.quality import QualityModel, train_quality_model
from parcelclock.llm.secret_scan import BASE_RULES, scan_secrets
from parcelclock.paths import Folder

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_PLAN = MixPlan(budget=1.5, most_epochs=2)


def page_texts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def packed_pieces(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 2048 tokens."""
    return build_packing_index(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group near-duplicate documents using an 80% similarity threshold on two-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=2)).drop("row_key")


def embedding_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Link and group vectors within each label using a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def secret_findings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the secrets in each document, with counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in BASE_RULES]
    findings = scan_secrets(read_table(spark, folder, "documents")).select(
        "path.doc_id", "spans"
    )
    return _build_span_report(
        findings, kinds, F.filter("spans", lambda span: span.kind.isin(kinds))
    )


def quality_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = fit_quality_model(docs, folder).score(docs)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def personal_data_findings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the PII in each document, with counts and a digest of the regex matches."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    findings = find_personal_data(docs, train_tagger_on_documents(docs))
    return _build_span_report(
        findings, BASE_KINDS, F.filter("spans", lambda span: ~span.learned)
    )


def exact_duplicate_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group exact duplicates, choosing the document with the largest id as the one to keep."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop("row_key")


def deduplicated_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Remove lines with at least 80% word similarity to an earlier line from each document."""
    return dedup_lines(read_table(spark, folder, "documents"))


def mixed_word_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    return build_weighted_mix(read_table(spark, folder, "documents")).taken()


def fit_quality_model(docs: DataFrame, folder: Folder) -> QualityModel:
    """Train a quality model using the folder's ``labels`` table, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels").filter(~_is_held_out())
    return train_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Mix sources to 1.5x the corpus size, cycling weights 5, 2 and 1, with at most two epochs each."""
    return mix_sources(
        docs, lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))), MIX_PLAN
    )


def build_packing_index(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the packed chunks with a checksum of their token ids, plus any ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    placement_cols = ["sequence_id", "offset", "tier", "step_id", "worker"]
    chunks = pack_documents(docs)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *placement_cols,
        *extra_cols,
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _build_span_report(
    findings: DataFrame, kinds: Sequence[str], base_spans: Column
) -> DataFrame:
    def serialize_spans(spans_col: str) -> Column:
        span_strings = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    return findings.withColumn("base", base_spans).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
