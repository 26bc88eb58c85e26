"""Tests that small-file compaction preserves all rows, even when interrupted."""

from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1

from parcelclock.jobs.maintenance import compact_orders
from parcelclock.paths import SharedPath
from parcelclock.sinks.compaction import compact
from parcelclock.sinks.tables import FolderTable
from tests.support.compare import to_sorted_rows
from tests.support.stops import stopped_at
from tests.support.tables import make_df

FRAGMENTED = date(2024, 6, 3)
WHOLE = date(2024, 6, 4)
ORDERS_SCHEMA = "order_id string, dt date"
FILES = [
    [("a", FRAGMENTED), ("a", FRAGMENTED), ("b", None), ("c", WHOLE)],
    [("a", FRAGMENTED), ("d", None)],
    [("e", FRAGMENTED)],
]
ALL_ROWS = to_sorted_rows(row for file in FILES for row in file)


@pytest.fixture
def table(spark, tmp_path):
    for rows in FILES:
        make_df(spark, ORDERS_SCHEMA, rows).coalesce(1).write.parquet(
            str(tmp_path), "append", "dt"
        )
    return FolderTable(spark, tmp_path)


def test_rewrites_only_fragmented_partitions(table, tmp_path):
    original_files = list(tmp_path.glob(f"dt={WHOLE}/*"))
    summary = to_sorted_rows(
        compact_orders(table), "dt", "row_count", "orders", "files"
    )
    assert summary == [(None, 2, 2, 1), (FRAGMENTED, 4, 2, 1), (WHOLE, 1, 1, 1)]
    assert to_sorted_rows(table.read()) == ALL_ROWS
    assert list(tmp_path.glob(f"dt={WHOLE}/*")) == original_files
    assert compact(table) == set()


def test_splits_large_partition_into_files_near_target_size(spark, tmp_path):
    orders_df = spark.range(0, 30_000, numPartitions=30).select(
        sha1(F.hex("id")).alias("order_id")
    )
    orders_df.withColumn("dt", lit(WHOLE)).write.parquet(str(tmp_path), "append", "dt")
    table = FolderTable(spark, tmp_path, target_bytes=300_000)
    assert compact(table) == {WHOLE}
    sizes = [file.stat().st_size for file in tmp_path.glob("dt=*/*.parquet")]
    assert len(sizes) > 1 and all(200_000 < size < 400_000 for size in sizes)
    assert to_sorted_rows(table.read(), "order_id") == to_sorted_rows(orders_df)
    assert compact(table) == set()


def test_compacts_ten_files_at_80_percent_of_target_size(spark, tmp_path):
    orders_df = spark.range(0, 30_000, numPartitions=10).select(
        sha1(F.hex("id")).alias("order_id")
    )
    orders_df.withColumn("dt", lit(WHOLE)).write.parquet(str(tmp_path), "append", "dt")
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("dt=*/*.parquet"))
    table = FolderTable(spark, tmp_path, target_bytes=total_bytes // 8)
    assert compact(table) == {WHOLE}
    assert len(list(tmp_path.glob("dt=*/*.parquet"))) in (7, 8)
    assert to_sorted_rows(table.read(), "order_id") == to_sorted_rows(orders_df)


def interrupt_with_empty_partition(table, tmp_path):
    """Fail compaction at the worst point: old partition files removed, new file not yet in place."""
    with stopped_at(
        SharedPath,
        "move_to",
        lambda _, destination: f"{tmp_path}/dt={FRAGMENTED}/" in str(destination),
    ):
        compact(table)
    assert not list(tmp_path.glob(f"dt={FRAGMENTED}/*.parquet"))


@pytest.mark.parametrize("moves", range(0, 10, 3))
def test_failure_during_file_moves_does_not_lose_or_duplicate_rows(table, moves):
    move_counter = count()
    with stopped_at(SharedPath, "move_to", lambda *_: next(move_counter) >= moves):
        compact(table)
    assert to_sorted_rows(table.read()) == ALL_ROWS
    assert to_sorted_rows(compact_orders(table), "row_count", "files") == [
        (1, 1),
        (2, 1),
        (4, 1),
    ]


def test_recovery_restores_partition_and_keeps_rows_appended_after_failure(
    spark, table, tmp_path
):
    interrupt_with_empty_partition(table, tmp_path)
    make_df(spark, ORDERS_SCHEMA, [("late", FRAGMENTED)]).write.parquet(
        str(tmp_path), "append", "dt"
    )
    compact(table)
    assert to_sorted_rows(table.read()) == [*ALL_ROWS, ("late", FRAGMENTED)]


@pytest.mark.parametrize("order_id", ["z", "a"])
def test_recovery_preserves_partition_overwritten_after_failure(
    spark, table, tmp_path, order_id
):
    interrupt_with_empty_partition(table, tmp_path)
    table.replace_days(make_df(spark, ORDERS_SCHEMA, [(order_id, FRAGMENTED)]))
    compact(table)
    assert to_sorted_rows(table.read().filter(col("dt") == FRAGMENTED)) == [
        (order_id, FRAGMENTED)
    ]
