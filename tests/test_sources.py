"""Tests for reading input tables: lookback windows, schema validation, file and catalog sources."""

from datetime import date
from decimal import Decimal

import pytest

from parcelclock.plans.report.sections import report_order_columns
from parcelclock.sources import (
    SCHEMAS,
    DatabaseTables,
    FolderTables,
    Lookback,
    SchemaMismatch,
    open_tables,
)
from tests.support.compare import get_physical_plan, to_sorted_rows
from tests.support.tables import parse_time, make_df, make_order, write_tables

AS_OF = date(2024, 6, 30)


def test_lookback_starts_at_midnight_and_has_upper_bound_only_if_closed(spark):
    timestamps = ["2024-04-30 23:59:59.9", "2024-05-01 00:00:00", "2024-06-30 23:59:59"]
    timestamps.append("2024-07-01 00:00:00")
    df = make_df(
        spark,
        "text string, time timestamp_ntz",
        [(t, parse_time(t)) for t in timestamps],
    )
    for closed, in_window in ((False, timestamps[1:]), (True, timestamps[1:3])):
        window = Lookback(AS_OF, closed=closed)
        expected = [(text,) for text in in_window]
        assert to_sorted_rows(window.scan(df, by="time"), "text") == expected
        assert to_sorted_rows(df.filter(window.covers_text("text")), "text") == expected


def test_lookback_rejects_negative_days():
    with pytest.raises(ValueError, match="-1 days"):
        Lookback(AS_OF, -1)


@pytest.fixture
def orders(spark, tmp_path):
    rows = [
        make_order("old", dt=date(2024, 4, 30)),
        make_order("new", dt=date(2024, 5, 1)),
    ]
    return open_tables(spark, write_tables(tmp_path / "files", order_facts=rows))[
        "order_facts"
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_lookback_prunes_date_partitions(spark, tmp_path, orders, file_format):
    tables = FolderTables(spark, tmp_path, file_format)
    orders.write.save(str(tables.path("order_facts")), file_format, partitionBy="dt")
    result_df = report_order_columns(spark, tables)
    assert to_sorted_rows(result_df, "order_id") == [("new",)]
    assert (
        ">= 2024-05-01"
        in get_physical_plan(result_df).split("PartitionFilters: [")[1].split("]")[0]
    )


def test_reads_tables_from_catalog(spark, orders):
    orders.withColumn("extra", orders.dt).write.saveAsTable("all_orders")
    tables = DatabaseTables(
        spark, "sales", elsewhere={"order_facts": "default.all_orders"}
    )
    assert tables["order_facts"].columns == orders.columns
    assert to_sorted_rows(report_order_columns(spark, tables), "order_id") == [("new",)]


def make_mapped_tables(spark, value_sql: str, declared_type: str) -> DatabaseTables:
    spark.sql(f"SELECT {value_sql} AS theirs").createOrReplaceTempView("their_table")
    table_mapping = {"ours": "their_table"}
    column_mapping = {"ours": {"v": "theirs"}}
    return DatabaseTables(
        spark,
        None,
        table_mapping,
        column_mapping,
        schemas={"ours": f"v {declared_type}"},
    )


@pytest.mark.parametrize(
    ("value", "declared", "read"),
    [
        ("7S", "bigint", 7),
        ("7L", "int", 7),
        ("'-7'", "bigint", -7),
        ("true", "int", 1),
        ("7", "string", "7"),
        ("'25.9'", "decimal(10,2)", Decimal("25.90")),
        ("'2024-06-30'", "date", AS_OF),
        ("array(1, 2)", "array<bigint>", [1, 2]),
        ("string(NULL)", "date", None),
    ],
)
def test_catalog_column_is_cast_when_lossless(spark, value, declared, read):
    assert to_sorted_rows(
        open_tables(spark, make_mapped_tables(spark, value, declared), validate=True)[
            "ours"
        ]
    ) == [(read,)]


@pytest.mark.parametrize(
    ("value", "declared"),
    [
        ("'yes'", "int"),
        ("'007'", "bigint"),
        ("3000000000", "int"),
        ("1.5", "int"),
        ("2", "boolean"),
        ("'25.999'", "decimal(10,2)"),
        ("'2024-06-30 10:00:00'", "date"),
        ("DATE '2024-06-30'", "int"),
    ],
)
def test_catalog_type_mismatch_error_includes_column_name(spark, value, declared):
    tables = make_mapped_tables(spark, value, declared)
    with pytest.raises(
        SchemaMismatch, match="their_table: column (v|theirs) is .*, not "
    ):
        tables.validate()
    with pytest.raises(Exception, match="their_table: column (v|theirs) is .*, not "):
        tables["ours"].collect()


def test_validation_reports_column_missing_from_files(spark, tmp_path):
    folder = write_tables(
        tmp_path, SCHEMAS | {"first_mile_logs": "lbn string, dt date"}
    )
    with pytest.raises(
        SchemaMismatch, match="first_mile_logs: .*created_on is missing"
    ):
        open_tables(spark, folder, validate=True)
