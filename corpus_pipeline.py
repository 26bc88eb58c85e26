"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the input data directory. All but
the last preserve their input columns, regardless of name. Every stage accepts an empty DataFrame,
and long texts are processed in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from parcelclock.llm.documents import filter_kept_documents
from parcelclock.llm.exact_dedup import find_exact_duplicates
from parcelclock.llm.minhash import find_near_duplicates
from parcelclock.llm.queries import (
    MIN_QUALITY_SCORE,
    build_packing_index,
    fit_quality_model,
    build_weighted_mix,
)
from parcelclock.llm.stages import main, run_stages
from parcelclock.paths import Folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Filter by a quality classifier trained on ``sf_dir`` labels. Blank texts are not scored."""
    nested_df = docs.select("text", struct("*").alias("row"))
    scored_df = fit_quality_model(docs, sf_dir).score(nested_df)
    return scored_df.filter(col("score") >= MIN_QUALITY_SCORE).select("row.*")


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Deduplicate at 80% 5-word shingle similarity, keeping the smallest id and all blank texts."""
    return filter_kept_documents(docs, find_near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Upsample, truncate or drop documents to match the source weights. Copies keep their id."""
    mixed_df = build_weighted_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Pack all rows, including upsampled copies, into sequences of at most 2048 tokens."""
    return build_packing_index(docs, "ids")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: Folder, folder: Folder | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each output under ``folder``.

    Rerunning with the same folder resumes an interrupted run after its last completed stage. If no
    folder is given, a new one is created under the shared folder.
    """
    return run_stages(spark, STAGES, sf_dir, folder)


if __name__ == "__main__":
    main(STAGES)
