"""Staging tables that let an interrupted run resume."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelclock.paths import Folder, SharedPath
from parcelclock.session import run_concurrently


class StagingArea:
    """A directory of staging tables, each with a completion marker naming the run that wrote it.

    The marker (``<name>.receipt``) is cleared before a write and set after it succeeds, so a partially
    written table, or one from another run, is never treated as complete. If ``database`` is set, the
    tables are saved to the catalog by name, and only the markers are stored in the directory.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, run: str, database: str | None = None
    ):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.database = database
        self._finished = f"finished: {run} in {database or 'this folder'}\n"

    def is_finished(self, name: str) -> bool:
        """Return whether this run has finished writing the table."""
        return self._receipt(name).read_text() == self._finished

    def stage(
        self, tables: Mapping[str, DataFrame], resume: bool = False
    ) -> dict[str, DataFrame]:
        """Overwrite the named tables concurrently and return them as read back from storage.

        With ``resume``, tables that this run has already completed are not rewritten.
        """
        pending = [name for name in tables if not (resume and self.is_finished(name))]
        for name in pending:
            self._receipt(name).write_text("")
        run_concurrently(
            self.spark, [partial(self._write, name, tables[name]) for name in pending]
        )
        return {name: self._read(name, df) for name, df in tables.items()}

    def _read(self, name: str, template_df: DataFrame) -> DataFrame:
        if self.database:
            return self.spark.table(f"{self.database}.{name}")
        return self.spark.read.schema(template_df.schema).parquet(
            str(self.folder / name)
        )

    def _write(self, name: str, df: DataFrame) -> None:
        if self.database:
            df.write.saveAsTable(f"{self.database}.{name}", "parquet", "overwrite")
        else:
            df.write.parquet(str(self.folder / name), mode="overwrite")
        self._receipt(name).write_text(self._finished)

    def _receipt(self, name: str) -> SharedPath:
        return self.folder / f"{name}.receipt"
