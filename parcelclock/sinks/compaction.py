"""Small-file compaction for date-partitioned tables. The rows are left unchanged."""

from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
)

from parcelclock.functions.flags import null_safe_isin
from parcelclock.sinks.switch import (
    FileSwitch,
    list_data_files,
    recover_interrupted_switches,
)
from parcelclock.sinks.tables import FolderTable

FilesPerDay = dict[date | None, int]


def get_file_sizes(table: FolderTable) -> DataFrame:
    """Return the count of data ``files`` and total ``bytes`` per ``dt``, without opening any file."""
    files_df = table.spark.read.format("binaryFile").load(str(table.path))
    day = col("dt") if "dt" in files_df.columns else lit(None)
    return files_df.groupBy(day.cast("date").alias("dt")).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: FolderTable) -> set[date | None]:
    """Compact multi-file partitions whose average file size is below target, and return their dates.

    Compacted files are written once to staging, then swapped in. They compress better than their inputs,
    so a partition may need another pass. Each pass reduces the file count, so the loop terminates.
    """
    recover_interrupted_switches(table.path)
    compacted_days: set[date | None] = set()
    while plan := _plan(table):
        _rewrite_partitions(table, plan)
        compacted_days.update(plan)
        if all(num_files == 1 for num_files in plan.values()):
            break
    return compacted_days


def _plan(table: FolderTable) -> FilesPerDay:
    """Return the target file count of each fragmented partition. Collects at most one row per day."""
    target_file_count = greatest(floor(col("bytes") / table.target_bytes), lit(1))
    fragmented_df = get_file_sizes(table).filter(target_file_count < col("files"))
    return dict(fragmented_df.select("dt", target_file_count).collect())


def _rewrite_partitions(table: FolderTable, plan: FilesPerDay) -> None:
    files = list_data_files(table.path)
    old_files = {
        partition: files[partition]
        for partition in (table.day_path(day).name for day in plan)
    }
    table_df = table.spark.read.load(
        str(table.path), table.file_format, mergeSchema=True
    )
    df = table_df.withColumn("dt", col("dt").cast("date")).filter(
        null_safe_isin("dt", plan)
    )
    switch = FileSwitch(table.path)
    _repartition_by_output_file(df, plan).write.save(
        str(switch.beside), table.file_format, partitionBy="dt"
    )
    switch.run(old_files, switch.beside)


def _repartition_by_output_file(df: DataFrame, plan: FilesPerDay) -> DataFrame:
    """Spread each day's rows evenly over its files, hashing scan position so retries are deterministic."""
    *partition_offsets, num_partitions = accumulate(plan.values(), initial=0)
    plan_table = pa.table(
        {"_day": list(plan), "_first": partition_offsets, "_files": list(plan.values())}
    )
    plan_df = df.sparkSession.createDataFrame(
        plan_table, "_day date, _first int, _files int"
    )
    return (
        df.withColumn("_place", F.hash(monotonically_increasing_id()))
        .join(broadcast(plan_df), col("dt").eqNullSafe(col("_day")))
        .repartitionById(num_partitions, col("_first") + pmod("_place", "_files"))
        .select(df.columns)
    )
