"""Run the lake's jobs and the named queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.daily_load import publish_from_bronze, run_daily_load, run_history
from tillhouse.jobs.dashboards import PAGES, export_dashboards
from tillhouse.jobs.full_refresh import run_full_refresh
from tillhouse.jobs.incremental import (
    delivered_backlog,
    landed_backlog,
    merge_backlog,
    refresh_gold,
)
from tillhouse.jobs.ingest import land_all, read_bronze_tables
from tillhouse.jobs.merge_and_publish import merge_and_publish, merge_history
from tillhouse.jobs.restatement import restate_masters
from tillhouse.jobs.snapshots import CATALOG_SNAPSHOTS, STORE_SNAPSHOTS
from tillhouse.jobs.transform import STAGES, TransformRun
from tillhouse.jobs.validate import (
    backfill_check_log,
    log_checks,
    read_check_log,
    score_loads,
)
from tillhouse.named_queries import QUERIES
from tillhouse.quality.gate import QualityGateError, enforce_gate
from tillhouse.session import build_session
from tillhouse.sources.bronze import read_drop_folder
from tillhouse.sources.csv_files import write_quoted_csv
from tillhouse.sources.lake import IncompleteTableError, Lake
from tillhouse.sources.raw import SourceTables, Tables
from tillhouse.streaming import jobs as streams
from tillhouse.streaming.sources import read_parquet_stream, run_available_now

#: Exit code when a quality check blocks the data. Other errors exit with 1.
BLOCKED = 3

# Maps each streaming job name to its function, source folders and silver input tables.
_STREAMS = {
    "till-exports": (streams.land_till_exports, ["pos_export_files"], []),
    "store-sales": (streams.maintain_store_sales, ["store_sales"], []),
    "daily-fact": (
        streams.maintain_daily_fact,
        ["store_sales", "online_sales"],
        ["product_catalog", "store_master"],
    ),
    "hourly-orders": (streams.maintain_hourly_orders, ["order_api_pages"], []),
    "store-monitor": (streams.monitor_store_quality, ["store_sales"], []),
}

_SNAPSHOTS = {"products": CATALOG_SNAPSHOTS, "stores": STORE_SNAPSHOTS}

# Maps each query-specific parameter to the function that parses its command-line value.
_QUERY_PARAMETERS = {
    "first": date.fromisoformat,
    "last": date.fromisoformat,
    "n": int,
    "as_of": date.fromisoformat,
    "load_date": date.fromisoformat,
    "scored_from": date.fromisoformat,
    "model_path": str,
}


def _show_rows(df: DataFrame, num_rows: int = 50) -> None:
    df.show(num_rows, truncate=False)


def _open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(spark, options.lake, options.format)


def _open_source_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if options.drop_folder:
        return read_drop_folder(spark, options.source, options.load_date)
    return SourceTables(spark, options.source)


def _daily_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest, validate and publish one load. Without a source, read the load from bronze."""
    lake = _open_lake(spark, options)
    if options.source:
        run_daily_load(lake, _open_source_tables(spark, options), options.load_date)
    else:
        publish_from_bronze(lake, options.load_date)
    _show_rows(run_history(lake).orderBy("load_date", ascending=False))
    enforce_gate(read_check_log(lake, options.load_date), options.load_date)


def _full_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the lake from complete raw tables."""
    run_full_refresh(
        _open_lake(spark, options), SourceTables(spark, options.source)
    ).show(vertical=True)


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest every delivered load into bronze."""
    _show_rows(
        land_all(
            _open_lake(spark, options), SourceTables(spark, options.source)
        ).orderBy("load_date", "source")
    )


def _backfill_checks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill quality check results and scores for every load in complete raw tables."""
    lake = _open_lake(spark, options)
    backfill_check_log(lake, SourceTables(spark, options.source))
    score_loads(lake)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate complete raw tables, or one load in bronze, and log the results."""
    lake = _open_lake(spark, options)
    raw = (
        SourceTables(spark, options.source)
        if options.source
        else read_bronze_tables(lake, [options.load_date])
    )
    results = log_checks(lake, raw, options.load_date)
    _show_rows(results.orderBy("dataset", "check_name"))
    enforce_gate(results, options.load_date)


def _transform(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build silver, gold and the quality report in a resumable run."""
    run = TransformRun(
        _open_lake(spark, options), SourceTables(spark, options.source), options.run
    )
    run.start(options.until)
    _show_rows(run.summary())


def _merge_sales(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge pending loads, from the source or from bronze, into the sales fact, and refresh the report tables."""
    lake = _open_lake(spark, options)
    if options.source:
        backlog = delivered_backlog(lake, SourceTables(spark, options.source))
    else:
        backlog = landed_backlog(lake, options.landed_until)
    if options.each_load:
        merge_and_publish(lake, backlog)
        _show_rows(
            merge_history(lake).orderBy(
                ["load_date", "table_name"], ascending=[False, True]
            )
        )
    else:
        merge_backlog(backlog)
        refresh_gold(lake)


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the latest product and store snapshots to all published sales and report tables."""
    restate_masters(_open_lake(spark, options), SourceTables(spark, options.source))


def _merge_snapshots(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge new snapshots into a master table and log their changes."""
    snapshots = _SNAPSHOTS[options.master]
    snapshots.merge(
        _open_lake(spark, options),
        SourceTables(spark, options.source)[snapshots.export.deliveries],
    )


def _export_dashboards(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export each dashboard visual's data as CSV, and print the output folders."""
    lake = _open_lake(spark, options)
    for visual in export_dashboards(lake, options.pages):
        print(visual.folder(lake))


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement against the views silver_<table> and gold_<table>, and show the first rows."""
    lake = _open_lake(spark, options)
    lake.create_views()
    with suppress(IncompleteTableError):
        streams.get_live_store_sales(lake).read().createOrReplaceTempView(
            f"silver_{streams.LIVE_STORE_SALES}"
        )
    _show_rows(spark.sql(options.statement), options.rows)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from the Parquet files arriving in SOURCE/<table>/."""
    lake, (job, source_names, master_tables) = (
        _open_lake(spark, options),
        _STREAMS[options.job],
    )
    input_streams = [
        read_parquet_stream(spark, name, f"{options.source}/{name}")
        for name in source_names
    ]
    writer = job(
        *input_streams, *(lake.silver(name).read() for name in master_tables), lake
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of a named query, or write the full result."""
    query = QUERIES[options.name]
    query_params = {
        name: value
        for name in _QUERY_PARAMETERS
        if (value := getattr(options, name)) is not None
    }
    if (
        unknown_params := query_params.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{options.name} has no parameter {', '.join(sorted(unknown_params))}."
        )
    result = query(spark, options.source, **query_params)
    if options.output is None:
        _show_rows(result, options.rows)
    elif options.format == "csv":
        write_quoted_csv(result, options.output)
    else:
        result.write.format(options.format).save(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the named queries.")

    def add_command(
        name: str, action: Callable, source: bool = True, lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if source:
            subparser.add_argument(
                "--source", required=True, help="the folder to read from"
            )
        if lake:
            subparser.add_argument(
                "--lake", required=True, help="the root of bronze, silver and gold"
            )
            subparser.add_argument(
                "--format", choices=["parquet", "orc"], default="parquet"
            )
        return subparser

    def add_source_or_bronze_command(
        name: str, action: Callable, date_flag: str, date_help: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, action, source=False)
        input_group = subparser.add_mutually_exclusive_group(required=True)
        input_group.add_argument("--source", help="the folder to read from")
        input_group.add_argument(
            date_flag, type=date.fromisoformat, metavar="YYYY-MM-DD", help=date_help
        )
        return subparser

    daily = add_command("daily-load", _daily_load, source=False)
    daily.add_argument("--source", help="the folder to read from")
    daily.add_argument(
        "--load-date", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    daily.add_argument(
        "--drop-folder",
        action="store_true",
        help="SOURCE holds this load's CSV and JSON files",
    )
    add_command("full-refresh", _full_refresh)
    add_command("land", _land)
    add_source_or_bronze_command(
        "validate", _validate, "--load-date", "the landed load to check"
    )
    add_command("backfill-checks", _backfill_checks)
    transform = add_command("transform", _transform)
    transform.add_argument(
        "--run", required=True, help="the run's name; give it again to resume"
    )
    transform.add_argument("--until", choices=STAGES, default=STAGES[-1])
    merge = add_source_or_bronze_command(
        "merge-sales", _merge_sales, "--landed-until", "the last landed load to merge"
    )
    merge.add_argument(
        "--each-load",
        action="store_true",
        help="refresh and log the report tables after every load",
    )
    add_command("restate", _restate)
    add_command("merge-snapshots", _merge_snapshots).add_argument(
        "master", choices=_SNAPSHOTS
    )
    export = add_command("export-dashboards", _export_dashboards, source=False)
    export.add_argument("--pages", nargs="+", choices=PAGES, default=PAGES)
    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", help="an interval such as '5 minutes'; without it, catch up and stop"
    )
    sql = add_command("sql", _sql, source=False)
    sql.add_argument("statement")
    query = add_command("query", _query, lake=False)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--output", help="a new folder for the result")
    query.add_argument("--format", choices=["parquet", "orc", "csv"], default="parquet")
    for name, arg_type in _QUERY_PARAMETERS.items():
        query_names = [
            query_name
            for query_name, func in QUERIES.items()
            if name in inspect.signature(func).parameters
        ]
        query.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            help=f"for {' and '.join(query_names)}",
        )
    for command_parser in (sql, query):
        command_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in ``spark`` or a new session, and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, function in sorted(QUERIES.items()):
            print(f"{name:32}{function.__doc__}")
        return 0
    try:
        options.action(spark or build_session(), options)
    except QualityGateError as error:
        print(error, file=sys.stderr)
        return BLOCKED
    return 0
