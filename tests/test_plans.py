"""Tests that Spark's physical plans for large inputs scale to a large cluster."""

import re

import pytest

from parcelclock.catalog import QUERIES
from parcelclock.entities.tasks import recent_milestones
from parcelclock.plans.report.full import priority_report
from parcelclock.plans.report.lookups import ReportSources
from parcelclock.session import settings
from parcelclock.sources import (
    DEFAULT_WINDOW,
    FLAT_SCHEMAS,
    SCHEMAS,
    FolderTables,
    open_tables,
)
from tests.support.compare import get_physical_plan
from tests.support.tables import make_order, make_shipment, write_tables

PLAN_QUERY_NAMES = [
    name for name, query in QUERIES.items() if ".plans." in query.__module__
]


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("name", PLAN_QUERY_NAMES)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(spark, messy_data, name):
    plan = get_physical_plan(QUERIES[name](spark, messy_data))
    assert not re.findall("Cartesian|Broadcast|EvalPython", plan)


def test_task_logs_use_predicate_pushdown_and_partial_aggregation(spark, messy_data):
    plan = get_physical_plan(
        recent_milestones(open_tables(spark, messy_data), DEFAULT_WINDOW)
    )
    above_scan, scan = plan.split("task_logs.parquet")
    assert "partial_min" in above_scan.rpartition("Exchange")[2]
    assert "GreaterThanOrEqual(dt,2024-05-01)" in scan and "In(status, " in scan
    assert "GreaterThanOrEqual(created_on,2024-05-01)" in scan
    assert "struct<task_id:bigint,status:string,created_on:string,dt:date>" in scan


def test_order_id_joins_shuffle_orders_once(spark, no_data, as_if_large):
    report_df = priority_report(
        ReportSources(open_tables(spark, no_data), DEFAULT_WINDOW)
    )
    lines = get_physical_plan(report_df).splitlines()
    above_orders_scan = lines[
        : next(n for n, line in enumerate(lines) if "order_facts" in line)
    ]
    assert sum("Join [order_id" in line for line in above_orders_scan) == 5
    assert sum("hashpartitioning(order_id" in line for line in above_orders_scan) == 1


def test_report_section_prunes_unused_nested_fields(spark, messy_data):
    plan = get_physical_plan(QUERIES["report_priority_fees"](spark, messy_data))
    assert "charges_applicablevalue" in plan
    assert not re.findall("gratification|order_items|cashbacks", plan)


def test_salting_duplicate_orders_preserves_column_pruning(
    spark, tmp_path, as_if_large
):
    source = write_tables(
        tmp_path, order_facts=[make_order()] * 3, shipments=[make_shipment()]
    )
    plan = get_physical_plan(QUERIES["report_promise_flags"](spark, source))
    assert "_row_salt" in plan
    assert not re.findall("partner_name|speinter_name", plan)


@pytest.mark.parametrize("schemas", [SCHEMAS, FLAT_SCHEMAS], ids=["nested", "flat"])
def test_report_samples_tables_once_and_never_samples_joins(
    spark, tmp_path, as_if_large, monkeypatch, schemas
):
    sampled_files, df_class = [], type(spark.range(1))

    def record_sample(df, *args, sample=df_class.sample, **kwargs):
        sampled_files.append(df.inputFiles())
        return sample(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "sample", record_sample)
    tables = FolderTables(spark, write_tables(tmp_path, schemas), schemas=schemas)
    report_df = priority_report(ReportSources(tables, DEFAULT_WINDOW))
    assert sampled_files and all(len(files) == 1 for files in sampled_files)
    assert len({files[0] for files in sampled_files}) == len(sampled_files)

    # Without a hot key, a lookup already grouped by its join key needs no extra shuffle.
    plan = get_physical_plan(report_df)
    assert not re.findall(r"hash\(|_salt", plan)
    assert (
        plan.count("hashpartitioning(lbn")
        == plan.count("hashpartitioning(task_id")
        == 2
    )
