"""Run the warehouse jobs from a shell or a scheduler."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trackwarden import registry
from trackwarden.checks.evidence import FailureStore
from trackwarden.checks.impact import compare_check_settings
from trackwarden.checks.rules import RULES_STORE, run_rules
from trackwarden.checks.spec import Check, catalog_checks
from trackwarden.config import RUN_METADATA_COLUMNS, Bounds, Run
from trackwarden.errors import JobError
from trackwarden.models.facts import filter_tracks
from trackwarden.models.publishing import TRACK_FACT
from trackwarden.monitoring.anomalies import file_stream_outliers
from trackwarden.monitoring.check_log import append_archived_results
from trackwarden.operators.comparison import compare_builds
from trackwarden.operators.frames import row_counts
from trackwarden.plans import adhoc, reporting
from trackwarden.plans.build import GATE_TABLE, Build, gate_passed
from trackwarden.plans.daily import load_tracks, run_daily
from trackwarden.plans.dashboard import refresh_dashboard
from trackwarden.plans.layers import LAYERS, read_models
from trackwarden.plans.monitor import run_monitor
from trackwarden.plans.refresh import refresh_warehouse
from trackwarden.plans.reload import run_reload
from trackwarden.plans.upkeep import compact_warehouse
from trackwarden.session import build_session
from trackwarden.sources.deliveries import QUARANTINE_TABLE, RAW_TABLE
from trackwarden.sources.exports import FAILED_EXPORTS_TABLE
from trackwarden.sources.run_results import failed_checks, read_result_files
from trackwarden.sources.tables import read_lookups, read_parquet
from trackwarden.storage.warehouse import Warehouse
from trackwarden.streaming.jobs import STREAMS, configure_session, open_stream
from trackwarden.streaming.sink import catch_up

# The exit status of a job that ran to its end and found the quality gate closed. Retrying it will not help.
EXIT_QUALITY_GATE_FAILED = 3

type Command = Callable[[SparkSession, Namespace], DataFrame]


def daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a delivery, build the marts, check them and decide the quality gate."""
    return run_daily(
        spark,
        args.input,
        args.warehouse,
        _run(args),
        _load_checks(args),
        **_get_load_options(args),
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the raw table with a folder of CSV files."""
    warehouse = Warehouse(spark, args.warehouse)
    raw = load_tracks(warehouse, args.input, _run(args), **_get_load_options(args))
    set_aside = FAILED_EXPORTS_TABLE if args.by_header else QUARANTINE_TABLE
    return row_counts({RAW_TABLE: raw, set_aside: warehouse.read(set_aside)})


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild and check the layers from the stored raw table."""
    lookups = read_lookups(spark, args.lookups) if args.lookups else {}
    return refresh_warehouse(
        Warehouse(spark, args.warehouse),
        _run(args),
        lookups,
        args.layers,
        _load_checks(args),
    )


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the checks on the warehouse as it stands and count their results."""
    warehouse = Warehouse(spark, args.warehouse)
    Build(warehouse, _run(args)).check(_load_checks(args))
    return warehouse.read(GATE_TABLE)


def impact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what proposed settings would do to each check that they govern. Nothing is stored."""
    models = read_models(Warehouse(spark, args.warehouse))
    return compare_check_settings(
        models, args.proposal.read_text(), _run(args).run_at, _read_overrides(args)
    )


def rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the checks that users have entered in a table, and keep their evidence."""
    warehouse = Warehouse(spark, args.warehouse)
    declared = read_parquet(spark, args.input, "check_rules")
    return run_rules(
        declared,
        read_models(warehouse),
        FailureStore(warehouse, RULES_STORE),
        _run(args).run_at,
    )


def outliers(spark: SparkSession, args: Namespace) -> DataFrame:
    """File the tracks that are streamed far more than their peers in the anomaly log."""
    warehouse = Warehouse(spark, args.warehouse)
    return file_stream_outliers(warehouse, warehouse.read("dedup_tracks"), _run(args))


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the results in archived JSON files to the check history, and list those that did not pass."""
    files = read_result_files(spark, args.input)
    append_archived_results(Warehouse(spark, args.warehouse), files)
    return failed_checks(files)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite the tables that have grown in pieces, and list the folders that are no longer needed."""
    return compact_warehouse(Warehouse(spark, args.warehouse))


def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure and check the marts, log the results and list the alerts."""
    return run_monitor(Warehouse(spark, args.warehouse), _run(args), _load_checks(args))


def reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold a batch of reloaded tracks into the latest rows, the history and the aggregate."""
    return run_reload(
        Warehouse(spark, args.warehouse),
        read_parquet(spark, args.input, "track_reloads"),
        _run(args),
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process the files that arrive in a folder, going on from where the last call stopped."""
    configure_session(spark, args.name)
    warehouse = Warehouse(spark, args.warehouse)
    writer = open_stream(
        args.name, args.input, warehouse, args.files_per_batch, _load_checks(args)
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        catch_up(writer)
    return adhoc.list_tables(warehouse)


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the data of the quality dashboard."""
    return refresh_dashboard(Warehouse(spark, args.warehouse)).orderBy("panel", "item")


def failures(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the failing checks with sample values."""
    return FailureStore(Warehouse(spark, args.warehouse)).summary()


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a standard report on the stored marts or logs."""
    return reporting.run_report(Warehouse(spark, args.warehouse), args.name, args.since)


def tracks(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the tracks of the fact that meet any combination of filters."""
    fact = Warehouse(spark, args.warehouse).read(TRACK_FACT)
    return filter_tracks(
        fact, args.genre, args.country, args.tier, args.years and Bounds(*args.years)
    )


def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count, column by column, how a mart of another warehouse differs from this one's."""
    old, new = (
        Warehouse(spark, root).read(args.mart).drop(*RUN_METADATA_COLUMNS)
        for root in (args.warehouse, args.other)
    )
    return compare_builds(old, new, args.key).orderBy("column_name")


def tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the tables, views and stored failures."""
    return adhoc.list_tables(Warehouse(spark, args.warehouse))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the tables, views and stored failures."""
    return adhoc.run_sql(Warehouse(spark, args.warehouse), args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet input tables; it needs no warehouse."""
    return registry.queries()[args.name](spark, args.input)


def build_parser() -> ArgumentParser:
    shown, stored, timed, checked, loaded = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    shown.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    shown.add_argument(
        "--rows",
        type=int,
        default=100,
        help="rows to print otherwise (default: %(default)s)",
    )
    stored.add_argument(
        "--warehouse",
        metavar="FOLDER",
        required=True,
        help="root folder of the warehouse",
    )
    timed.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="ISO time of the run, in UTC (default: now)",
    )
    timed.add_argument(
        "--run-id",
        help="give a retry the id of its first attempt (default: command and run time)",
    )
    checked.add_argument(
        "--checks",
        metavar="TOML",
        type=Path,
        help="file that changes settings and checks",
    )
    loaded.add_argument(
        "--by-header",
        action="store_true",
        help="find CSV columns by name; leave broken files out",
    )
    loaded.add_argument(
        "--stop-on-failure",
        action="store_true",
        help="with --by-header: a broken file is an error",
    )

    parser = ArgumentParser(prog="trackwarden", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *options: ArgumentParser) -> ArgumentParser:
        text = command.__doc__
        added = commands.add_parser(
            command.__name__, help=text, description=text, parents=[*options, shown]
        )
        added.set_defaults(command=command)
        return added

    add(daily, stored, timed, checked, loaded).add_argument(
        "input", help="folder with tracks/ and lookups/"
    )
    add(load, stored, timed, loaded).add_argument("input", help="folder of CSV files")
    refreshing = add(refresh, stored, timed, checked)
    refreshing.add_argument(
        "--lookups",
        metavar="FOLDER",
        help="reload the two lookups from the CSV files here",
    )
    refreshing.add_argument("--layers", nargs="+", choices=LAYERS, default=list(LAYERS))
    add(check, stored, timed, checked)
    add(impact, stored, timed, checked).add_argument(
        "proposal", type=Path, help="TOML file with the new settings"
    )
    add(rules, stored, timed).add_argument(
        "input", help="Parquet file or folder with the rules"
    )
    add(outliers, stored, timed)
    add(archive, stored).add_argument("input", help="folder of JSON result files")
    add(compact, stored)
    add(monitor, stored, timed, checked)
    add(reload, stored, timed).add_argument(
        "input", help="Parquet file or folder with the batch"
    )
    streaming = add(stream, stored, checked)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument("input", help="folder in which Parquet files arrive")
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )
    streaming.add_argument("--files-per-batch", type=int, metavar="COUNT")
    add(dashboard, stored)
    add(failures, stored)
    reading = add(report, stored)
    reading.add_argument(
        "name", choices=reporting.REPORTS, metavar="NAME", help="one of %(choices)s"
    )
    reading.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DAY",
        help="read the logs only from this day on",
    )
    filtering = add(tracks, stored)
    for option in ("--genre", "--country", "--tier"):
        filtering.add_argument(option, nargs="+", help="any of these, compared exactly")
    filtering.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"))
    comparing = add(compare, stored)
    comparing.add_argument("mart")
    comparing.add_argument(
        "other", help="root folder of the warehouse with the new build"
    )
    comparing.add_argument(
        "--key",
        nargs="+",
        required=True,
        metavar="COLUMN",
        help="columns that pair the rows",
    )
    add(tables, stored)
    add(sql, stored).add_argument("statement")
    querying = add(query)
    querying.add_argument(
        "name", choices=registry.queries(), metavar="NAME", help="one of %(choices)s"
    )
    querying.add_argument(
        "input", help="folder with one <table>.parquet per input table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trackwarden").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()

    try:
        result = args.command(spark, args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
    except (JobError, AnalysisException) as error:
        print(f"error: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    is_gated = args.command in (daily, refresh, check)
    return (
        EXIT_QUALITY_GATE_FAILED
        if is_gated and not gate_passed(Warehouse(spark, args.warehouse))
        else 0
    )


def _run(args: Namespace) -> Run:
    run_at = args.run_at or datetime.now(UTC)
    return Run(args.run_id or f"{args.command.__name__}-{run_at.isoformat()}", run_at)


def _get_load_options(args: Namespace) -> dict[str, bool]:
    return {"by_header": args.by_header, "stop_on_failure": args.stop_on_failure}


def _load_checks(args: Namespace) -> list[Check]:
    return catalog_checks(overrides=_read_overrides(args))


def _read_overrides(args: Namespace) -> str:
    return args.checks.read_text() if args.checks else ""
