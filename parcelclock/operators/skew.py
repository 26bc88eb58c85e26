"""Detection of hot keys that would overload a task, so operators can handle them separately.

Detection only affects the query plan. Results are the same whichever keys are classified as hot.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode, lit, when

from parcelclock.functions.flags import null_safe_isin
from parcelclock.operators.ranking import get_top_n_per_group

# Session settings: the on-disk size at which a table could overload a join task, and the
# row count at which a key is distributed across several tasks.
LARGE_INPUT_BYTES = "spark.parcelclock.skew.largeInputBytes"
HOT_KEY_ROWS = "spark.parcelclock.skew.hotKeyRows"
_DEFAULTS = {LARGE_INPUT_BYTES: 256_000_000, HOT_KEY_ROWS: 50_000}

_SAMPLED_ROWS_PER_HOT_KEY = 100

Transform = Callable[[DataFrame], DataFrame]


def profile_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, Counter]:
    """Return each key's hot values (including null) and their estimated row counts, in one scan.

    The number of values per key is capped at the shuffle partition count. A value beyond the cap is
    less frequent than all those returned, so it has fewer rows than the average partition.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(spark))
    sampled_df = df.select(*keys).sample(fraction, seed=0)
    exploded_df = sampled_df.withColumn("_key", explode(lit(list(keys))))
    masked_keys = [when(col("_key") == key, col(key)).alias(key) for key in keys]
    counts = exploded_df.groupBy("_key", *masked_keys).agg(
        (count("*") / fraction).alias("_rows")
    )
    hot_keys_df = counts.filter(col("_rows") >= get_hot_key_threshold(spark))
    top_keys_df = get_top_n_per_group(
        hot_keys_df, ["_key"], [desc("_rows")], get_shuffle_partitions(spark), "_rank"
    )
    profile = {key: Counter() for key in keys}
    for row in top_keys_df.collect():
        profile[row["_key"]][row[row["_key"]]] = round(row["_rows"])
    return profile


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the hot values of one key, most frequent first; see ``profile_keys``."""
    return [value for value, _ in profile_keys(df, [key])[key].most_common()]


def transform_with_skew_split(
    df: DataFrame, key: str, *, usual: Transform, hot: Transform
) -> DataFrame:
    """Apply the skew-safe ``hot`` transform to hot keys and the cheaper ``usual`` to the rest."""
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return usual(df)
    is_hot = null_safe_isin(key, hot_keys)
    return usual(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))


def get_input_sizes(df: DataFrame) -> list[int]:
    """Return Spark's size estimate in bytes for each input table; very large if unknown."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())]


def is_large(df: DataFrame) -> bool:
    """Return whether any input table of the DataFrame reaches the large-input threshold."""
    return max(get_input_sizes(df)) >= _get_int_setting(
        df.sparkSession, LARGE_INPUT_BYTES
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return _get_int_setting(spark, HOT_KEY_ROWS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
