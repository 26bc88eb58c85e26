"""Reconcile two tables that should be identical but have no unique key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from parcelclock.functions.flags import first_matching_label
from parcelclock.paths import Folder, resolve_job_folder, workspace
from parcelclock.sources import SchemaMismatch


class TablesDiffer(RuntimeError):
    """Raised when a strict comparison finds differences between two tables."""


def compare_tables(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    folder: Folder | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row per key whose rows differ as multisets. Keys and values use null-safe equality.

    The result has the keys, ``old_rows``, ``new_rows``, a ``finding`` (only_old, only_new, repeats or values)
    and, for values, the ``changed_columns`` whose sets of values differ. It is written to
    ``<folder>/findings``. Rows that occur more often on one side are written to ``<folder>/surplus`` with
    ``surplus_side`` and ``surplus_copies``. With ``strict``, any difference then raises ``TablesDiffer``.
    """
    _require_same_columns(old_df.schema, new_df.schema)
    spark = old_df.sparkSession
    folder = resolve_job_folder(spark, "comparison", folder)
    row = struct(*old_df.columns).alias("row")
    key = struct(*(col("row")[k].alias(k) for k in keys))
    combined_df = old_df.select(row, lit(True).alias("is_old")).union(
        new_df.select(row, lit(False))
    )
    counts_df = combined_df.groupBy("row").agg(
        count_if("is_old").alias("old_rows"), count_if(~col("is_old")).alias("new_rows")
    )

    with workspace(spark) as materialize:
        counts_df = materialize(counts_df).withColumn("key", key)
        mismatched_df = counts_df.filter("old_rows != new_rows")
        mismatched_df.selectExpr(
            "row.*",
            "if(old_rows > new_rows, 'old', 'new') AS surplus_side",
            "abs(old_rows - new_rows) AS surplus_copies",
        ).write.parquet(str(folder / "surplus"), mode="overwrite")
        findings_df = _classify_differences(
            counts_df.join(materialize(mismatched_df.select("key").distinct()), "key"),
            old_df.schema,
        )
        findings_df.write.parquet(str(folder / "findings"), mode="overwrite")

    findings_df = spark.read.schema(findings_df.schema).parquet(
        str(folder / "findings")
    )
    if strict and (mismatch_count := findings_df.count()):
        raise TablesDiffer(f"the rows of {mismatch_count} keys differ; see {folder}")
    return findings_df


def _require_same_columns(old_schema: StructType, new_schema: StructType) -> None:
    old_types, new_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (old_schema, new_schema)
    )
    mismatches = [
        f"{name} is {old_types.get(name, 'missing')} in the old table, {new_types.get(name, 'missing')} in the new"
        for name in old_types | new_types
        if old_types.get(name) != new_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def _classify_differences(counts_df: DataFrame, schema: StructType) -> DataFrame:
    totals = [F.sum(side).alias(side) for side in ("old_rows", "new_rows")]
    is_unmatched = expr("old_rows = 0 OR new_rows = 0")
    changed_columns_df = (
        counts_df.select(
            "key",
            "old_rows",
            "new_rows",
            explode(_row_to_typed_array(schema)).alias("cell"),
        )
        .groupBy("key", "cell")
        .agg(*totals)
        .filter(is_unmatched)
        .groupBy("key")
        .agg(sort_array(collect_set("cell.name")).alias("changed"))
    )
    finding_conditions = {
        "only_old": col("new_rows") == 0,
        "only_new": col("old_rows") == 0,
        "values": col("has_own_row"),
    }
    changed_names = when(col("finding") == "values", concat_ws(",", "changed"))
    return (
        counts_df.groupBy("key")
        .agg(*totals, bool_or(is_unmatched).alias("has_own_row"))
        .withColumn("finding", first_matching_label(finding_conditions, "repeats"))
        .join(changed_columns_df, "key", "left")
        .select(
            "key.*",
            "old_rows",
            "new_rows",
            "finding",
            changed_names.alias("changed_columns"),
        )
    )


def _row_to_typed_array(schema: StructType) -> Column:
    """Convert a row to an array of structs, one per column, with a field per data type to avoid casts."""
    types = list(dict.fromkeys(field.dataType for field in schema))

    def build_cell_struct(name: str) -> Column:
        type_index = types.index(schema[name].dataType)
        typed_values = [
            col("row")[name] if i == type_index else lit(None).cast(t)
            for i, t in enumerate(types)
        ]
        return struct(
            lit(name).alias("name"),
            *(v.alias(f"v{i}") for i, v in enumerate(typed_values)),
        )

    return array(*map(build_cell_struct, schema.names))
