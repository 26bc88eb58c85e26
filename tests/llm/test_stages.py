"""Tests for checkpointing and resuming a multi-stage pipeline."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull

from parcelclock.llm.stages import main, run_stages
from tests.support.compare import to_sorted_rows


def write_source(spark, folder, count):
    spark.range(count).toDF("doc_id").write.parquet(str(folder / "documents.parquet"))
    return folder


def make_filter_stage(name, condition, calls):
    def stage(spark, docs, source):
        calls.append(name)
        return docs.filter(condition)

    return name, stage


def test_resumes_after_last_completed_stage(spark, tmp_path):
    source = write_source(spark, tmp_path / "in", 10)
    calls = []
    even = make_filter_stage("even", "doc_id % 2 = 0", calls)
    failing = make_filter_stage(
        "large", isnull(assert_true(col("doc_id") < 8, "stopped")), calls
    )
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(spark, [even, failing], source, tmp_path / "out")
    for _ in range(2):
        result_df = run_stages(
            spark,
            [even, make_filter_stage("large", "doc_id > 4", calls)],
            source,
            tmp_path / "out",
        )
        assert to_sorted_rows(result_df) == [(6,), (8,)]
    assert calls == ["even", "large", "large"]


def test_checkpoint_is_not_reused_for_different_input(spark, tmp_path):
    small_source = write_source(spark, tmp_path / "few", 3)
    large_source = write_source(spark, tmp_path / "many", 7)
    even = make_filter_stage("even", "doc_id % 2 = 0", [])
    large = make_filter_stage("large", "doc_id > 4", [])
    assert (
        to_sorted_rows(run_stages(spark, [even, large], small_source, tmp_path / "out"))
        == []
    )
    assert to_sorted_rows(
        run_stages(spark, [even, large], large_source, tmp_path / "out")
    ) == [(6,)]
    assert to_sorted_rows(
        run_stages(spark, [large], large_source, tmp_path / "out")
    ) == [(5,), (6,)]


def test_cli_prints_row_count_and_output_path_per_stage(spark, tmp_path, capsys):
    source = write_source(spark, tmp_path / "in", 4)
    main(
        [make_filter_stage("even", "doc_id % 2 = 0", [])],
        f"--source {source} --folder {tmp_path}/out".split(),
    )
    name, count, output_path = capsys.readouterr().out.split()
    assert (name, count, to_sorted_rows(spark.read.parquet(output_path))) == (
        "even",
        "2",
        [(0,), (2,)],
    )
