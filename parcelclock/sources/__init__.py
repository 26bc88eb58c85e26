"""Input table schemas, readers and the lookback window."""

from parcelclock.sources.lookback import (
    DEFAULT_AS_OF,
    DEFAULT_WINDOW,
    LOOKBACK_DAYS,
    Lookback,
)
from parcelclock.sources.schemas import (
    FLAT_SCHEMAS,
    SCHEMAS,
    SchemaMismatch,
    parse_schema,
    require_columns,
)
from parcelclock.sources.tables import (
    DatabaseTables,
    FolderTables,
    Source,
    Tables,
    open_tables,
)

__all__ = [
    "DEFAULT_AS_OF",
    "DEFAULT_WINDOW",
    "FLAT_SCHEMAS",
    "LOOKBACK_DAYS",
    "SCHEMAS",
    "DatabaseTables",
    "FolderTables",
    "Lookback",
    "SchemaMismatch",
    "Source",
    "Tables",
    "open_tables",
    "parse_schema",
    "require_columns",
]
