"""Base class for streaming jobs, handling the job folder, checkpointing and execution."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from parcelclock.paths import Folder, resolve_job_folder
from parcelclock.session import run_concurrently
from parcelclock.sinks.keyed import KeyedTable
from parcelclock.sinks.ordered import build_pushdown_filter, write_sorted
from parcelclock.sources import DatabaseTables, FolderTables, open_tables

StreamSource = Folder | FolderTables | DatabaseTables

_COMPLETE = "_complete"


class StreamJob(ABC):
    """A streaming job that upserts each micro-batch into tables.

    All state is stored in these tables, sorted by key, so late data is never dropped and a batch
    reads only the state for its own keys. Tables and checkpoints are both stored under ``folder``.
    A job restarted on the same folder resumes where it stopped: Spark replays an unfinished batch
    with the same batch ID, and the tables skip IDs they have already committed.
    """

    name: ClassVar[str]

    def __init__(
        self, spark: SparkSession, source: StreamSource, folder: Folder | None = None
    ):
        self.spark = spark
        self.tables = open_tables(spark, source)
        self.folder = resolve_job_folder(spark, self.name, folder)
        self._run = uuid.uuid4().hex

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def run(self, trigger_interval: str | None = None) -> DataFrame:
        """Process all available data and return the result, or run indefinitely if given an interval."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.arrivals()
            .writeStream.foreachBatch(self._apply_read_once)
            .trigger(**trigger)
        )
        query = writer.start(
            checkpointLocation=str(self.folder / "checkpoints" / "upserts")
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _apply_read_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def _share_out(
        self,
        batch_df: DataFrame,
        batch_id: int,
        table_filters: Mapping[KeyedTable, str],
    ) -> None:
        """Concurrently upsert into each table the batch rows that match its filter."""
        upserts = [
            partial(table.upsert, batch_df.filter(condition), batch_id)
            for table, condition in table_filters.items()
        ]
        run_concurrently(self.spark, upserts)

    def _fixed_rows(
        self, static_df: DataFrame, lookup_keys: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return a superset of the static table's rows that match ``lookup_keys``.

        The first batch contains the backlog, so it reads the table directly. Later batches look up
        their keys in a sorted copy, which is rebuilt only when the table's files change.
        """
        if batch_id == 0:
            return static_df
        sorted_path = self.folder / "fixed" / self._version_of(static_df)
        if not (sorted_path / _COMPLETE).exists():
            write_sorted(static_df, lookup_keys.columns, sorted_path, apart=True)
            (sorted_path / _COMPLETE).write_text()
        return (
            self.spark.read.schema(static_df.schema)
            .parquet(str(sorted_path))
            .filter(build_pushdown_filter(lookup_keys))
        )

    def _version_of(self, df: DataFrame) -> str:
        """Hash a table's file listing. A table with no input files is assumed to change on every run."""
        if not (files := df.inputFiles()):
            return self._run
        listing = self.spark.read.format("binaryFile").load(files)
        return str(
            listing.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )
