"""Test that raw task log ingestion writes each row to exactly one table, preserving its values."""

from datetime import date

import pytest

from parcelclock.jobs.ingest import TaskLogStore
from parcelclock.sinks.tables import FolderTable
from parcelclock.sources import SCHEMAS, SchemaMismatch
from tests.support.compare import to_sorted_rows
from tests.support.tables import (
    PARTITION_DATE,
    make_arrow_table,
    parse_time,
    make_task_log,
)

NEXT_DAY = date(2024, 6, 2)
TIME = "2024-06-01 10:00:00.25"
# The remark and the malformed timestamp are synthetic test data.
REMARK = 'said "later",\r\nrang twice 🚚 दरवाज़ा बंद'
BAD_TIME = "01/06/2024 10:00"


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that overwrites landing zone date partitions with the given logs."""
    landing_table = FolderTable(spark, tmp_path / "landing", "orc")

    def overwrite_partitions(rows, schema=SCHEMAS["task_logs"]):
        landing_table.replace_days(
            spark.createDataFrame(make_arrow_table(schema, rows), schema)
        )
        return landing_table

    return overwrite_partitions


@pytest.fixture
def store(spark, tmp_path):
    return TaskLogStore(spark, tmp_path / "store")


def test_rows_are_accepted_or_quarantined_with_first_validation_error(land, store):
    rows = [
        make_task_log(1, "STARTED", TIME, remarks=REMARK),
        make_task_log(1, "STARTED", TIME, remarks=REMARK),
        make_task_log(None, "started", BAD_TIME),
        make_task_log(2, None, BAD_TIME, remarks=REMARK),
        make_task_log(3, "STARTED ", TIME),
    ]
    store.load(land(rows))
    assert (
        to_sorted_rows(store.accepted())
        == [(1, None, "STARTED", parse_time(TIME), REMARK, PARTITION_DATE)] * 2
    )
    assert to_sorted_rows(store.quarantined()) == [
        ("bad_time", 2, None, None, BAD_TIME, REMARK, PARTITION_DATE),
        ("null_task", None, None, "started", BAD_TIME, None, PARTITION_DATE),
        ("unknown_status", 3, None, "STARTED ", TIME, None, PARTITION_DATE),
    ]
    assert to_sorted_rows(store.summary())[:2] == [
        (PARTITION_DATE, "accepted", 2, parse_time(TIME), parse_time(TIME)),
        (PARTITION_DATE, "bad_time", 1, None, None),
    ]


def test_reload_overwrites_partition_in_both_tables(land, store):
    store.load(
        land(
            [
                make_task_log(1, "STARTED", BAD_TIME),
                make_task_log(2, "STARTED", TIME, dt=NEXT_DAY),
            ]
        )
    )
    corrected_table = land(
        [
            make_task_log(1, "STARTED", TIME),
            make_task_log(9, "STARTED", TIME, dt=NEXT_DAY),
        ]
    )
    store.load(corrected_table, days=[PARTITION_DATE])
    assert to_sorted_rows(store.accepted(), "task_id", "dt") == [
        (1, PARTITION_DATE),
        (2, NEXT_DAY),
    ]
    assert to_sorted_rows(store.quarantined()) == []


@pytest.mark.parametrize(
    ("landed_as", "complaint"),
    [("", "status is missing"), ("status int,", "status is int, not string")],
)
def test_schema_mismatch_in_one_partition_aborts_load(
    land, store, tmp_path, landed_as, complaint
):
    land([make_task_log(1, "STARTED", TIME)])
    mismatched_schema = SCHEMAS["task_logs"].replace("status string,", landed_as)
    with pytest.raises(SchemaMismatch, match=f"dt={NEXT_DAY}: column {complaint}"):
        store.load(land([make_task_log(2, None, TIME, dt=NEXT_DAY)], mismatched_schema))
    assert not (tmp_path / "store").exists()
