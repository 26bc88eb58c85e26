"""Publish the priority-delivery report, or run a related query, stream or maintenance job."""

import inspect
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from parcelclock.catalog import QUERIES, STREAMS, SUBJECTS
from parcelclock.jobs.gate import MIN_DELIVERED_RATIO, PUBLISHED, PublishGate
from parcelclock.jobs.ingest import TaskLogStore
from parcelclock.jobs.migration import TablesDiffer, compare_tables
from parcelclock.jobs.nightly import REPORT_TABLE, NoOrders, run_report
from parcelclock.jobs.refresh import IncrementalReport
from parcelclock.operators.keys import RepeatedKey
from parcelclock.plans.audits.keys import lookup_key_audit
from parcelclock.plans.report.full import compute_control_totals
from parcelclock.session import build_session
from parcelclock.sinks.compaction import compact
from parcelclock.sinks.tables import (
    TARGET_FILE_BYTES,
    CatalogTable,
    FolderTable,
    WouldEmptyTable,
)
from parcelclock.sources import (
    FLAT_SCHEMAS,
    LOOKBACK_DAYS,
    SCHEMAS,
    DatabaseTables,
    FolderTables,
    Lookback,
    SchemaMismatch,
    Tables,
)
from parcelclock.sources.lookback import local_now

_SHOWN_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. Exit with a message on data errors."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (
        NoOrders,
        RepeatedKey,
        SchemaMismatch,
        TablesDiffer,
        WouldEmptyTable,
    ) as error:
        raise SystemExit(f"parcelclock: {error}") from error


def _list(options: Namespace) -> None:
    """List the named queries."""
    for subject, queries in SUBJECTS.items():
        print(f"\n{subject}")
        for query in queries:
            print(f"  {query.__name__:30}{inspect.getdoc(query).splitlines()[0]}")


def _report(options: Namespace) -> None:
    """Build the staging tables, publish the report, and show its control totals."""
    spark = _get_session(options)
    tables = _tables(spark, options)
    if options.strict_keys:
        window = Lookback(options.as_of, options.days, closed=options.replay)
        lookup_key_audit(spark, tables, window, strict=True)
    if options.table:
        target = CatalogTable(spark, options.table, options.report_format)
    else:
        target = FolderTable(
            spark, f"{options.folder}/{REPORT_TABLE}", options.report_format
        )
    report = run_report(
        spark,
        tables,
        options.folder,
        options.as_of,
        options.days,
        target=target,
        staging_database=options.staging_database,
        keep_history=options.keep_history,
        resume=options.resume,
        replay=options.replay,
        estimate_as_fallback=options.estimate_as_fallback,
        allow_empty=options.allow_empty,
    )
    compute_control_totals(report).orderBy("dt", ascending=False).show(_SHOWN_ROWS)


def _gate(options: Namespace) -> None:
    """Build a candidate report and publish it only if its delivered ratio meets the threshold."""
    spark = _get_session(options)
    gate = PublishGate(spark, options.folder, options.least_delivered_share)
    outcome = gate.offer(_tables(spark, options), Lookback(options.as_of, options.days))
    gate.runs().orderBy("run_number", ascending=False).show(_SHOWN_ROWS, truncate=False)
    if outcome != PUBLISHED:
        raise SystemExit(f"parcelclock: the report was refused as {outcome}")


def _refresh(options: Namespace) -> None:
    """Rebuild only the report partitions affected by newly ingested rows."""
    spark = _get_session(options)
    report = IncrementalReport(
        spark, _tables(spark, options), options.start, options.folder
    )
    print(f"rebuilt {len(report.refresh(options.through))} days")


def _compare(options: Namespace) -> None:
    """Show the keys whose rows differ between two tables, and write out the unmatched rows."""
    spark = _get_session(options)
    old_df, new_df = (
        spark.read.load(name, options.format) if "/" in name else spark.table(name)
        for name in (options.old, options.new)
    )
    diff_df = compare_tables(
        old_df, new_df, options.key, options.folder, options.strict
    )
    diff_df.show(_SHOWN_ROWS, truncate=False)


def _query(options: Namespace) -> None:
    """Run a named query; write its result, or show its first rows."""
    spark = _get_session(options)
    query = QUERIES[options.name]
    kwargs = {
        "as_of": options.as_of,
        "days": options.days,
        "window": Lookback(options.as_of, options.days),
        "split_day": options.split_day,
        "folder": options.folder,
    }
    result = query(
        spark, _tables(spark, options), **_filter_supported_kwargs(query, kwargs)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_SHOWN_ROWS, truncate=False)


def _stream(options: Namespace) -> None:
    """Run a streaming job to update its table, either once or on a trigger interval."""
    spark = _get_session(options)
    rate_limits = (
        {"maxBytesPerTrigger": options.batch_bytes} if options.batch_bytes else {}
    )
    tables = FolderTables(spark, options.source, options.format, rate_limits)
    STREAMS[options.name](spark, tables, options.folder).run(options.every)


def _ingest(options: Namespace) -> None:
    """Ingest ORC task logs from the landing zone and quarantine invalid records."""
    spark = _get_session(options)
    landing = FolderTable(spark, options.landing, "orc")
    TaskLogStore(spark, options.folder).load(landing, options.day)


def _compact(options: Namespace) -> None:
    """Compact the small files of a table partitioned by dt."""
    table = FolderTable(
        _get_session(options), options.table, options.format, options.target_bytes
    )
    print(f"rewrote {len(compact(table))} days")


def _filter_supported_kwargs(func: Callable, kwargs: dict) -> dict:
    """Return the keyword arguments that ``func`` declares, omitting None values."""
    params = inspect.signature(func).parameters
    return {
        name: value
        for name, value in kwargs.items()
        if name in params and value is not None
    }


def _get_session(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _tables(spark: SparkSession, options: Namespace) -> Tables:
    schemas = FLAT_SCHEMAS if options.flat else SCHEMAS
    if options.mapping:
        mapping = tomllib.loads(options.mapping.read_text(encoding="utf-8"))
        mapping_args = map(mapping.get, ("database", "tables", "columns"))
        return DatabaseTables(spark, *mapping_args, schemas=schemas)
    if options.database:
        return DatabaseTables(spark, options.database, schemas=schemas)
    return FolderTables(spark, options.source, options.format, schemas=schemas)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="parcelclock", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; spark-submit decides by default"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list)

    report = add_command("report", _report)
    _add_source_and_window_args(report)
    report.add_argument(
        "--folder", required=True, help="where the staged and published tables lie"
    )
    report.add_argument("--table", help="publish to this catalog table instead")
    report.add_argument(
        "--report-format", default="parquet", help="for a new table, such as orc"
    )
    report.add_argument(
        "--staging-database", help="stage the helper tables in this database"
    )
    flags = {
        "--keep-history": "replace only the window's days of placement",
        "--resume": "keep the helper tables that a stopped run had finished",
        "--replay": "end the window with the as-of date",
        "--estimate-as-fallback": "judge orders without a committed time by their first estimate",
        "--strict-keys": "publish nothing if a lookup key repeats",
        "--allow-empty": "publish even if the window holds no order",
    }
    for flag, help_text in flags.items():
        report.add_argument(flag, action="store_true", help=help_text)

    gate = add_command("gate", _gate)
    _add_source_and_window_args(gate)
    gate.add_argument(
        "--folder", required=True, help="where the live report and candidates lie"
    )
    gate.add_argument(
        "--least-delivered-share", type=float, default=MIN_DELIVERED_RATIO
    )

    refresh = add_command("refresh", _refresh)
    _add_source_args(refresh)
    refresh.set_defaults(flat=False, through=local_now().date() - timedelta(days=1))
    refresh.add_argument(
        "--folder", required=True, help="where the published table lies"
    )
    refresh.add_argument(
        "--start", required=True, type=date.fromisoformat, help="first filing day"
    )
    refresh.add_argument(
        "--through", type=date.fromisoformat, help="yesterday by default"
    )

    compare = add_command("compare", _compare)
    for side in ("old", "new"):
        compare.add_argument(side, help="a catalog table, or a path with a slash in it")
    compare.add_argument(
        "--key", required=True, action="append", help="may be given several times"
    )
    compare.add_argument("--format", default="parquet")
    compare.add_argument(
        "--folder", required=True, help="where the findings and surplus rows go"
    )
    compare.add_argument(
        "--strict", action="store_true", help="fail if anything differs"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    _add_source_and_window_args(query)
    query.add_argument(
        "--split-day", type=date.fromisoformat, help="models learn from before it"
    )
    query.add_argument(
        "--folder", help="where a query that keeps tables or a model puts them"
    )
    query.add_argument("--output", help="a new folder for the result, as Parquet")

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--source", required=True, help="the folder in which source files arrive"
    )
    stream.add_argument("--format", default="parquet")
    stream.add_argument(
        "--folder", required=True, help="where the tables and checkpoints lie"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--batch-bytes", help="the most input for one batch, such as 500g"
    )

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("--landing", required=True, help="ORC files, partitioned by dt")
    ingest.add_argument("--folder", required=True, help="where the loaded tables lie")
    ingest.add_argument(
        "--day", type=date.fromisoformat, action="append", help="all by default"
    )

    compaction = add_command("compact", _compact)
    compaction.add_argument("table", help="the table's folder")
    compaction.add_argument("--format", default="parquet")
    compaction.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    return parser


def _add_source_args(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", help="a folder with a <name>.<format> for each table"
    )
    source.add_argument("--database", help="a catalog database with the tables")
    source.add_argument(
        "--mapping", type=Path, help="a TOML file of catalog tables and columns"
    )
    parser.add_argument("--format", default="parquet")


def _add_source_and_window_args(parser: ArgumentParser) -> None:
    _add_source_args(parser)
    parser.add_argument(
        "--flat", action="store_true", help="each detail of an order has a table"
    )
    today = local_now().date()
    parser.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="today by default"
    )
    parser.add_argument(
        "--days", type=int, default=LOOKBACK_DAYS, help="how far to look back"
    )
