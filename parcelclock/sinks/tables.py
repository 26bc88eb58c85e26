"""Output tables that support full and per-partition overwrites with a target file size."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelclock.paths import Folder, SharedPath, workspace
from parcelclock.session import settings
from parcelclock.sinks.switch import (
    FileSwitch,
    list_data_files,
    recover_interrupted_switches,
    list_completed_switches,
)

TARGET_FILE_BYTES = 128_000_000

# Spark sizes tasks by shuffle bytes, and columnar output files are smaller by roughly this factor.
_SHUFFLE_TO_FILE_RATIO = 2
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WouldEmptyTable(RuntimeError):
    """Raised when an empty DataFrame would overwrite a non-empty table without ``allow_empty``."""


class DailyTable(ABC):
    """A table partitioned by its last column, ``dt``."""

    def __init__(self, spark: SparkSession, file_format: str, target_bytes: int):
        self.spark = spark
        self.file_format = file_format
        self.target_bytes = target_bytes

    @abstractmethod
    def replace_all(self, df: DataFrame, allow_empty: bool = False) -> None:
        """Overwrite the whole table. Existing data is untouched until ``df`` is fully written."""

    def replace_days(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        Disable ``rebalance`` if ``df`` is already partitioned to match the desired file layout.
        """
        if not rebalance:
            self._overwrite_days(df)
            return
        with self.sized_files():
            self._overwrite_days(df.hint("rebalance", "dt"))

    def sized_files(self) -> AbstractContextManager[None]:
        """Configure AQE to rebalance small partitions into one file each and large ones to the target size."""
        task_bytes = self.target_bytes * _SHUFFLE_TO_FILE_RATIO
        return settings(
            self.spark,
            {
                "spark.sql.adaptive.enabled": "true",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
                # Opening a file is slow, so write even small partitions in parallel.
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
                "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            },
        )

    @abstractmethod
    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. An explicit schema skips inference and allows reading an empty directory."""

    @abstractmethod
    def _overwrite_days(self, df: DataFrame) -> None: ...


class FolderTable(DailyTable):
    """A table stored as ``<path>/dt=<day>/`` partition directories."""

    def __init__(
        self,
        spark: SparkSession,
        path: Folder,
        file_format: str = "parquet",
        target_bytes: int = TARGET_FILE_BYTES,
    ):
        super().__init__(spark, file_format, target_bytes)
        self.path = SharedPath(spark, path)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        recover_interrupted_switches(self.path)
        return self.spark.read.load(str(self.path), self.file_format, schema)

    def is_empty(self) -> bool:
        """Return whether the table has no data files."""
        return not self._files()

    def days(self) -> set[date]:
        """Return the non-null partition dates that have data files."""
        return {
            date.fromisoformat(name[3:])
            for name in self._files()
            if name[3:] != _NULL_PARTITION
        }

    def day_path(self, day: date | None) -> SharedPath:
        """Return the partition directory for ``day``."""
        return self.path / f"dt={day or _NULL_PARTITION}"

    def replace_all(self, df: DataFrame, allow_empty: bool = False) -> None:
        if not self.path.exists():
            self._write_new(df, self.path)
            return
        old_files = self._files()
        switch = FileSwitch(self.path)
        self._write_new(df, switch.beside)
        if old_files and not allow_empty and not list_data_files(switch.beside):
            raise WouldEmptyTable(
                f"{self.path} was left as it is, since nothing would replace its rows"
            )
        switch.run(old_files, switch.beside)

    def switch_days(self, df: DataFrame) -> None:
        """Overwrite partitions like ``replace_days``, but without data loss if interrupted."""
        old_files = self._files()
        switch = FileSwitch(self.path)
        self._write_new(df, switch.beside)
        switch.run(
            {day: old_files.get(day, []) for day in list_data_files(switch.beside)},
            switch.beside,
        )

    def take_over(self, source_table: "FolderTable") -> None:
        """Replace all data by moving in another table's files, which must be on the same file system."""
        FileSwitch(self.path).run(self._files(), source_table.path)

    def superseded(self) -> list[SharedPath]:
        """List the directories of files replaced by overwrites or compaction, which are safe to expire."""
        return list_completed_switches(self.path)

    def empty_day(self, day: date, like: DataFrame) -> None:
        """Truncate one partition, which ``replace_days`` cannot do."""
        like.drop("dt").limit(0).write.save(
            str(self.day_path(day)), self.file_format, "overwrite"
        )

    def _files(self) -> dict[str, list[str]]:
        recover_interrupted_switches(self.path)
        return list_data_files(self.path)

    def _write_new(self, df: DataFrame, path: SharedPath) -> None:
        """Write to a new directory, failing if it exists so that nothing is overwritten."""
        with self.sized_files():
            df.hint("rebalance", "dt").write.save(
                str(path), self.file_format, partitionBy="dt"
            )

    def _overwrite_days(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.save(str(self.path), self.file_format, "overwrite", "dt")


class CatalogTable(DailyTable):
    """A catalog table. Writes to an existing table keep its definition and match columns by position."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        file_format: str = "parquet",
        target_bytes: int = TARGET_FILE_BYTES,
    ):
        super().__init__(spark, file_format, target_bytes)
        self.name = name

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.table(self.name)

    def replace_all(self, df: DataFrame, allow_empty: bool = False) -> None:
        if not self.spark.catalog.tableExists(self.name):
            self.replace_days(df)
            return
        with workspace(self.spark) as materialize:
            df = materialize(df)
            if not allow_empty and df.isEmpty() and not self.read().isEmpty():
                raise WouldEmptyTable(
                    f"{self.name} was left as it is, since nothing would replace its rows"
                )
            if self._partitions() != ["dt"]:
                self._insert(df, "static")
                return
            # Static overwrite truncates the table first; dynamic overwrite swaps partitions in after writing.
            self.replace_days(df)
            written_partitions = {
                f"dt={row.dt or _NULL_PARTITION}"
                for row in df.select("dt").distinct().collect()
            }
            existing_partitions = {
                row[0]
                for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            }
            for partition in existing_partitions - written_partitions:
                dt_literal = (
                    "NULL" if partition[3:] == _NULL_PARTITION else f"'{partition[3:]}'"
                )
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP PARTITION (dt = {dt_literal})"
                )

    def _overwrite_days(self, df: DataFrame) -> None:
        if not self.spark.catalog.tableExists(self.name):
            df.write.saveAsTable(self.name, self.file_format, partitionBy="dt")
        elif self._partitions() == ["dt"]:
            self._insert(df, "dynamic")
        else:
            raise ValueError(
                f"{self.name} is not partitioned by dt, so other days would be lost"
            )

    def _partitions(self) -> list[str]:
        return [
            c.name for c in self.spark.catalog.listColumns(self.name) if c.isPartition
        ]

    def _insert(self, df: DataFrame, partition_mode: str) -> None:
        with settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": partition_mode}
        ):
            df.write.insertInto(self.name, overwrite=True)
