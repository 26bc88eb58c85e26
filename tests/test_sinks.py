"""Tests for sinks: full and partition overwrites, upserts, staging and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from parcelclock.paths import SharedPath, get_shared_folder, materialize, workspace
from parcelclock.session import settings
from parcelclock.sinks.keyed import KeyedTable, ReplacingTable
from parcelclock.sinks.staging import StagingArea
from parcelclock.sinks.tables import CatalogTable, FolderTable, WouldEmptyTable
from tests.support.compare import to_sorted_rows
from tests.support.stops import stopped_at
from tests.support.tables import make_df

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)
DAILY_SCHEMA = "v int, dt date"
COUNTS_SCHEMA = "k string, n bigint"


@pytest.mark.parametrize("place", ["folder", "catalog"])
def test_replace_days_keeps_other_partitions_and_replace_all_drops_them(
    spark, tmp_path, place
):
    table = (
        FolderTable(spark, tmp_path)
        if place == "folder"
        else CatalogTable(spark, "daily")
    )
    table.replace_days(
        make_df(spark, DAILY_SCHEMA, [(1, MONDAY), (2, TUESDAY), (3, None)])
    )
    table.replace_days(make_df(spark, DAILY_SCHEMA, [(4, TUESDAY)]))
    assert to_sorted_rows(table.read()) == [(1, MONDAY), (3, None), (4, TUESDAY)]
    table.replace_all(make_df(spark, DAILY_SCHEMA, [(5, TUESDAY)]))
    assert to_sorted_rows(table.read()) == [(5, TUESDAY)]
    with pytest.raises(WouldEmptyTable):
        table.replace_all(make_df(spark, DAILY_SCHEMA, []))
    assert to_sorted_rows(table.read()) == [(5, TUESDAY)]
    table.replace_all(make_df(spark, DAILY_SCHEMA, []), allow_empty=True)
    assert to_sorted_rows(table.read(DAILY_SCHEMA)) == []


def test_table_is_unchanged_when_computing_new_rows_fails(spark, tmp_path):
    table = FolderTable(spark, tmp_path)
    table.replace_all(make_df(spark, DAILY_SCHEMA, [(1, MONDAY)]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_all(
            spark.range(3).selectExpr("int(1 / id) AS v", "current_date() AS dt")
        )
    assert to_sorted_rows(table.read()) == [(1, MONDAY)]


def test_table_is_unchanged_when_final_write_stage_fails(spark, tmp_path):
    table = FolderTable(spark, tmp_path)
    table.replace_all(make_df(spark, DAILY_SCHEMA, [(1, MONDAY)]))
    missing_codec = {"spark.sql.parquet.compression.codec": "lzo"}
    with settings(spark, missing_codec), pytest.raises(Exception, match="LzoCodec"):
        table.replace_all(make_df(spark, DAILY_SCHEMA, [(2, MONDAY)]))
    assert to_sorted_rows(table.read()) == [(1, MONDAY)]


def test_workspace_deletes_its_tables_on_exit(spark):
    with workspace(spark) as store:
        files = [SharedPath(spark, file) for file in store(spark.range(3)).inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_replace_days_rejects_unpartitioned_catalog_table(spark):
    make_df(spark, DAILY_SCHEMA, [(1, MONDAY)]).write.saveAsTable("undivided")
    with pytest.raises(ValueError, match="other days would be lost"):
        CatalogTable(spark, "undivided").replace_days(
            make_df(spark, DAILY_SCHEMA, [(2, TUESDAY)])
        )


def test_file_count_scales_with_partition_size(spark, tmp_path):
    day = when(col("id") % 100 == 0, MONDAY).otherwise(TUESDAY).alias("dt")
    df = spark.range(0, 40_000, numPartitions=20).select(
        sha1(F.hex("id")).alias("v"), day
    )
    FolderTable(spark, tmp_path, target_bytes=200_000).replace_all(df)
    assert len(list(tmp_path.glob(f"dt={MONDAY}/*.parquet"))) == 1
    assert 3 <= len(list(tmp_path.glob(f"dt={TUESDAY}/*.parquet"))) <= 10


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert str(get_shared_folder(spark)) == spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(get_shared_folder(spark)) in file for file in files)


def test_resume_reuses_only_completed_stages_of_same_run(spark, tmp_path):
    def stage(run_id, value, resume):
        tables = dict.fromkeys("ab", make_df(spark, "v int", [(value,)]))
        staged = StagingArea(spark, tmp_path, run_id).stage(tables, resume)
        return [df.first().v for df in staged.values()]

    assert stage("monday", 1, resume=False) == [1, 1]
    assert stage("monday", 2, resume=True) == [1, 1]
    assert stage("tuesday", 3, resume=True) == [3, 3]
    with stopped_at(
        SharedPath, "write_text", lambda path, text: text and path.name[0] == "b"
    ):
        stage("tuesday", 4, resume=False)
    assert stage("tuesday", 5, resume=True) == [4, 5]


def add_up(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_upsert_applies_batch_exactly_once_despite_interruption(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COUNTS_SCHEMA, add_up)
    batch_df = make_df(spark, COUNTS_SCHEMA, [("a", 1)])
    assert to_sorted_rows(table.read()) == []
    assert table.upsert(batch_df, 0)
    with stopped_at(SharedPath, "write_text"):
        table.upsert(batch_df, 1)
    assert to_sorted_rows(table.read()) == [("a", 1)]
    assert table.upsert(batch_df, 1) and not table.upsert(batch_df, 1)
    assert to_sorted_rows(table.read()) == [("a", 2)]
    with pytest.raises(ValueError, match="needs batch 2 before batch 5"):
        table.upsert(batch_df, 5)


def test_compaction_limits_number_of_folders_read(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COUNTS_SCHEMA, add_up, fan_in=2)
    for batch_id in range(5):
        table.upsert(
            make_df(
                spark, COUNTS_SCHEMA, [("all", 1), (f"own{batch_id % 2}", batch_id)]
            )
        )
    assert to_sorted_rows(table.read()) == [("all", 5), ("own0", 6), ("own1", 4)]
    assert to_sorted_rows(table.read(before=3)) == [
        ("all", 3),
        ("own0", 2),
        ("own1", 1),
    ]
    assert to_sorted_rows(table.touched(3, "k")) == [("all", 4), ("own1", 4)]
    folders_read = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert len(folders_read) == 2
    assert folders_read | {path.name for path in table.superseded(keep_before=[])} == {
        folder.name for folder in tmp_path.iterdir()
    }


def test_later_batches_update_delete_and_reinsert_keys(spark, tmp_path):
    table = ReplacingTable(spark, tmp_path, COUNTS_SCHEMA, ["k"], fan_in=2)
    table.upsert(make_df(spark, COUNTS_SCHEMA, [("a", 9), ("b", 9), ("c", 9)]), 0)
    table.upsert(
        make_df(spark, COUNTS_SCHEMA, [("a", 1)]),
        1,
        make_df(spark, "k string", [("a",), ("b",)]),
    )
    assert to_sorted_rows(table.read()) == [("a", 1), ("c", 9)]
    table.upsert(make_df(spark, COUNTS_SCHEMA, [("b", 2)]), 2)
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 9)]


def test_initial_write_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "_owner.txt").write_text("logistics")
    table = FolderTable(spark, tmp_path)
    table.replace_all(spark.sql("SELECT 1 AS id, DATE '2024-06-01' AS dt"))
    assert (
        table.read().count() == 1
        and (tmp_path / "_owner.txt").read_text() == "logistics"
    )
