"""Input table sources.

Queries take their input as a mapping from table name to DataFrame, backed by a folder of files,
a catalog database, or a plain dict.
"""

from abc import abstractmethod
from collections.abc import Iterator, Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, raise_error, when

from parcelclock.paths import Folder, SharedPath
from parcelclock.session import run_concurrently
from parcelclock.sources import conversion
from parcelclock.sources.schemas import (
    SCHEMAS,
    SchemaMismatch,
    parse_schema,
    require_columns,
)

Tables = Mapping[str, DataFrame]
Source = Folder | Tables


class _DeclaredTables(Tables):
    def __init__(self, spark: SparkSession, schemas: Mapping[str, str]):
        self.spark = spark
        self.schemas = schemas

    def __iter__(self) -> Iterator[str]:
        return iter(self.schemas)

    def __len__(self) -> int:
        return len(self.schemas)

    def __contains__(self, name: object) -> bool:
        return name in self.schemas

    def validate(self) -> None:
        """Raise if a declared column is missing or has values that do not fit its declared type."""
        run_concurrently(self.spark, [partial(self._validate, name) for name in self])

    @abstractmethod
    def _validate(self, name: str) -> None: ...


class FolderTables(_DeclaredTables):
    """Tables stored at ``<folder>/<name>.<format>``, as a file or a folder optionally partitioned by dt.

    ``stream_options`` are passed to Spark's file stream source, for example ``maxBytesPerTrigger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        file_format: str = "parquet",
        stream_options: Mapping[str, str] | None = None,
        schemas: Mapping[str, str] = SCHEMAS,
    ):
        super().__init__(spark, schemas)
        self.folder = SharedPath(spark, folder)
        self.file_format = file_format
        self.stream_options = dict(stream_options or {})

    def path(self, name: str) -> SharedPath:
        """Return the path of a table."""
        return self.folder / f"{name}.{self.file_format}"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.load(
            str(self.path(name)), self.file_format, self.schemas[name]
        )

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and new files."""
        path = self.path(name)
        if path.is_file():
            # The file stream source accepts a directory or a glob, but not a single file path.
            path = self.folder / f"{{{path.name}}}"
        return self.spark.readStream.load(
            str(path), self.file_format, self.schemas[name], **self.stream_options
        )

    def _validate(self, name: str) -> None:
        df = self.spark.read.load(str(self.path(name)), self.file_format)
        require_columns(df.schema, self.schemas[name], name, check_types=False)


class DatabaseTables(_DeclaredTables):
    """Catalog tables whose names and types may differ from the declared schemas.

    Columns are cast to their declared types. If a cast would lose data, ``validate`` raises an
    error naming the column. A job that skips validation fails when it reads the offending value.

    Args:
        database: Database containing the tables that use their declared names.
        elsewhere: Fully qualified names of the remaining tables.
        columns: Per-table mapping from declared to catalog column names, where they differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str | None,
        elsewhere: Mapping[str, str] | None = None,
        columns: Mapping[str, Mapping[str, str]] | None = None,
        schemas: Mapping[str, str] = SCHEMAS,
    ):
        super().__init__(spark, schemas)
        default_names = {
            name: f"{database}.{name}" if database else name for name in schemas
        }
        self.names = default_names | dict(elsewhere or {})
        self.columns = dict(columns or {})
        if unknown := {*self.names, *self.columns} - set(schemas):
            raise SchemaMismatch(
                f"the mapping names unknown tables: {', '.join(sorted(unknown))}"
            )

    def __getitem__(self, name: str) -> DataFrame:
        return self._declared(name, self.spark.table(self.names[name]))

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and new rows."""
        return self._declared(name, self.spark.readStream.table(self.names[name]))

    def _validate(self, name: str) -> None:
        df = self._renamed(name, self.spark.table(self.names[name]))
        if loss_checks := _build_cast_loss_checks(df, self.schemas[name]):
            loss_counts = df.agg(*map(count_if, loss_checks.values())).first()
            if lossy_columns := [
                column for column, count in zip(loss_checks, loss_counts) if count
            ]:
                raise SchemaMismatch(
                    "; ".join(self._loss(name, df, column) for column in lossy_columns)
                )

    def _declared(self, name: str, df: DataFrame) -> DataFrame:
        df = self._renamed(name, df)
        fields = parse_schema(self.schemas[name])
        casts = {
            field.name: col(field.name).try_cast(field.dataType) for field in fields
        }
        for column, is_lost in _build_cast_loss_checks(df, self.schemas[name]).items():
            cast_error = raise_error(self._loss(name, df, column))
            casts[column] = when(is_lost, cast_error).otherwise(casts[column])
        return df.withColumns(casts)

    def _renamed(self, name: str, df: DataFrame) -> DataFrame:
        """Select the declared columns under their declared names, keeping the catalog's types."""
        fields = parse_schema(self.schemas[name])
        source_fields = {f.name.lower(): f for f in df.schema}
        source_names = {
            field.name: self.columns.get(name, {}).get(field.name, field.name)
            for field in fields
        }
        errors = [
            f"column {column} is missing"
            for column in source_names.values()
            if column.lower() not in source_fields
        ]
        for field in fields:
            actual_type = source_fields.get(
                source_names[field.name].lower(), field
            ).dataType
            if not conversion.is_compatible_type(actual_type, field.dataType):
                expected_type = field.dataType.simpleString()
                errors.append(
                    f"column {source_names[field.name]} is {actual_type.simpleString()}, not {expected_type}"
                )
        if errors:
            raise SchemaMismatch(f"{self.names[name]}: {'; '.join(errors)}")
        return df.select(
            [
                col(f"`{column}`").alias(declared)
                for declared, column in source_names.items()
            ]
        )

    def _loss(self, name: str, df: DataFrame, column: str) -> str:
        actual_type, expected_type = (
            schema[column].dataType
            for schema in (df.schema, parse_schema(self.schemas[name]))
        )
        return (
            f"{self.names[name]}: column {column} is {actual_type.simpleString()}, not "
            f"{expected_type.simpleString()}, and converting it would lose values"
        )


def _build_cast_loss_checks(df: DataFrame, declared_schema: str) -> dict[str, Column]:
    """Map each column with a potentially lossy cast to a predicate that flags lost values."""
    type_pairs = {
        f.name: (df.schema[f.name].dataType, f.dataType)
        for f in parse_schema(declared_schema)
    }
    return {
        name: conversion.is_lost_in_cast(col(name), *pair)
        for name, pair in type_pairs.items()
        if not conversion.is_lossless_cast(*pair)
    }


class CachedTables(Tables):
    """Opens each table only once, so a plan lists its files once and reads a consistent snapshot."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self._open = cache(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __contains__(self, name: object) -> bool:
        return name in self._tables


def open_tables(spark: SparkSession, source: Source, validate: bool = False) -> Tables:
    """Open a path as a folder of Parquet tables, or return a mapping of tables unchanged.

    If ``validate`` is set, check the columns of a folder or catalog source first.
    """
    tables = source if isinstance(source, Mapping) else FolderTables(spark, source)
    if validate and isinstance(tables, _DeclaredTables):
        tables.validate()
    return tables
