"""Run carstrata jobs. Paths may be on any file system that Spark is configured to access."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstrata.analytics import queries as analytics
from carstrata.catalogue import queries as catalogue
from carstrata.catalogue.history import store_edition
from carstrata.models import queries as models
from carstrata.operators.rules import SILVER_RULES, Rule
from carstrata.plans import queries as plans
from carstrata.plans.compaction import compact
from carstrata.plans.gold import GOLD_TABLE_SPECS, GoldLayer
from carstrata.plans.landed import (
    LANDED_TABLE_NAME,
    check_landed,
    run_fuel_analysis,
    ingest_and_report,
    summarize_landed_makes,
)
from carstrata.plans.medallion import Medallion
from carstrata.plans.repair import repair_silver
from carstrata.plans.withdrawal import apply_pending_withdrawal, withdraw_files
from carstrata.quality import queries as quality
from carstrata.quality.landing import compute_consumer_backlog
from carstrata.session import build_session
from carstrata.sources.bronze import BRONZE_FEED_TABLE_NAME, BronzeTable, load_specs
from carstrata.sources.files import BatchLimit, read_catalogue, read_lines, to_file_url
from carstrata.storage.location import Location
from carstrata.storage.retention import find_superseded_folders
from carstrata.storage.silver import SilverStore
from carstrata.storage.warehouse import DEFAULT_DATABASE, Warehouse
from carstrata.streaming import queries as streaming
from carstrata.streaming.daily import DailyFuelJob
from carstrata.streaming.flips import FuelFlipJob
from carstrata.streaming.ingest import (
    FeedIngest,
    get_column_history,
    ingest_feed,
    get_run_log,
    watch_feed,
)
from carstrata.streaming.job import DEFAULT_POLL_SECONDS, RunningJob
from carstrata.streaming.latest import LatestReportJob
from carstrata.streaming.quarantine import QuarantineJob
from carstrata.streaming.resends import DropResendsJob

REPORTS = {
    name: getattr(module, name)
    for module in (plans, streaming, catalogue, quality, analytics, models)
    for name in module.__all__
}
STREAMING_JOBS = {
    "quarantine": QuarantineJob,
    "latest": LatestReportJob,
    "resends": DropResendsJob,
    "daily": DailyFuelJob,
    "flips": FuelFlipJob,
}

Options = argparse.Namespace


def update(spark: SparkSession, options: Options) -> DataFrame:
    """Update bronze, silver and gold from the feed and the catalogue, then exit."""
    pipeline = _build_medallion(spark, options)
    pipeline.update(options.full_refresh)
    return pipeline.table_sizes()


def watch(spark: SparkSession, options: Options) -> None:
    """Update all layers continuously until interrupted, reloading the catalogue when it changes."""
    pipeline = _build_medallion(spark, options)
    _run_until_stopped(
        pipeline.start(options.poll_seconds),
        options.poll_seconds,
        pipeline.load_specs_if_changed,
    )


def gold(spark: SparkSession, options: Options) -> DataFrame:
    """Show a stored gold table in its defined sort order."""
    return GoldLayer(_build_warehouse(spark, options)).read(
        next(table for table in GOLD_TABLE_SPECS if table.name == options.gold)
    )


def metrics(spark: SparkSession, options: Options) -> DataFrame:
    """Show passed and dropped row counts per silver rule and batch, newest first. Safe while the job is running."""
    return (
        SilverStore(_build_warehouse(spark, options))
        .metrics.read()
        .orderBy(F.desc("batch_id"), "rule_name")
    )


def runs(spark: SparkSession, options: Options) -> DataFrame:
    """Show how many records and which columns each update added to bronze, newest first."""
    return (
        get_run_log(_build_warehouse(spark, options), BRONZE_FEED_TABLE_NAME)
        .read()
        .orderBy(F.desc("run_no"))
    )


def columns(spark: SparkSession, options: Options) -> DataFrame:
    """Show the feed columns in bronze, when each was added, and how many rows populate it."""
    warehouse = _build_warehouse(spark, options)
    history = get_column_history(
        BronzeTable(warehouse.root / BRONZE_FEED_TABLE_NAME),
        get_run_log(warehouse, BRONZE_FEED_TABLE_NAME).read(),
    )
    return history.orderBy("added_in_run", "column_name")


def backlog(spark: SparkSession, options: Options) -> DataFrame:
    """List the files with records not yet ingested into bronze, or into the landed table if it exists."""
    root = Location(spark, options.output)
    table_names = (
        [BRONZE_FEED_TABLE_NAME, LANDED_TABLE_NAME]
        if (root / LANDED_TABLE_NAME).exists()
        else [BRONZE_FEED_TABLE_NAME]
    )
    records_by_table = {
        name: BronzeTable(root / name).records() for name in table_names
    }
    return (
        compute_consumer_backlog(read_lines(spark, options.feed), records_by_table)
        .filter("n_backlog > 0")
        .orderBy("file_path")
    )


def edition(spark: SparkSession, options: Options) -> None:
    """Store the current catalogue as an edition and merge it into the specification history."""
    store_edition(
        _build_warehouse(spark, options),
        read_catalogue(spark, options.catalogue),
        options.published_at,
    )


def repair(spark: SparkSession, options: Options) -> None:
    """Backfill missing specifications in silver from the current catalogue and rebuild gold."""
    warehouse = _build_warehouse(spark, options)
    apply_pending_withdrawal(warehouse)
    silver = SilverStore(warehouse).rows
    repair_silver(silver, load_specs(warehouse, options.catalogue, options.infer_types))
    GoldLayer(warehouse).refresh(silver)


def withdraw(spark: SparkSession, options: Options) -> None:
    """Delete the given source files' rows from bronze and silver, and update the rule metrics and gold."""
    files = spark.createDataFrame(
        [(to_file_url(spark, path),) for path in options.files], "file_path string"
    )
    withdraw_files(
        _build_warehouse(spark, options), files, [*SILVER_RULES, *options.rule]
    )


def follow(spark: SparkSession, options: Options) -> None:
    """Update an auxiliary table from the available bronze records, then exit."""
    warehouse = _build_warehouse(spark, options)
    apply_pending_withdrawal(warehouse)
    STREAMING_JOBS[options.job](
        BronzeTable(warehouse.root / BRONZE_FEED_TABLE_NAME).record_stream(), warehouse
    ).drain()


def superseded(spark: SparkSession, options: Options) -> None:
    """Print the folders that are no longer used by any table."""
    for folder in find_superseded_folders(_build_warehouse(spark, options)):
        print(folder.path)


def ingest(spark: SparkSession, options: Options) -> None:
    """Ingest a folder's new JSON files into a standalone table, then exit. With --watch, ingest continuously."""
    paths = (options.feed, options.table, options.progress, options.schema)
    if options.watch:
        _run_until_stopped(
            watch_feed(spark, *paths, options.poll_seconds), options.poll_seconds
        )
        return
    result = ingest_feed(spark, *paths)
    print(
        f"{result.n_processed} records processed; new columns: {', '.join(result.new_columns) or 'none'}"
    )


def check(spark: SparkSession, options: Options) -> DataFrame:
    """Count a landed table's records and list them in id order."""
    return check_landed(spark, options.table, options.format)


def fuel(spark: SparkSession, options: Options) -> DataFrame:
    """Compare CO2, acceleration and range by fuel type on a landed table."""
    return run_fuel_analysis(spark, options.table, options.format)


def makes(spark: SparkSession, options: Options) -> DataFrame:
    """Count a landed table's rows, malformed lines and vehicles per make. Safe while ingestion is running."""
    return summarize_landed_makes(spark, options.table, options.format).orderBy(
        F.desc("n_rows"), "marca"
    )


def land(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest a folder's new JSON files and report by fuel type. With --watch, ingest until interrupted, then report."""
    warehouse = _build_warehouse(spark, options)
    if options.watch:
        job = FeedIngest.into(warehouse, LANDED_TABLE_NAME, options.feed).start(
            options.poll_seconds
        )
        _run_until_stopped(job, options.poll_seconds)
    return ingest_and_report(warehouse, options.feed)


def monthly(spark: SparkSession, options: Options) -> None:
    """Write a compacted copy of a landed table, partitioned by month."""
    compact(
        BronzeTable(Location(spark, options.table)).read(),
        Location(spark, options.target),
        "@arrived_at",
    )


def report(spark: SparkSession, options: Options) -> DataFrame:
    """Run a report, an analysis or a model on a warehouse or an archive."""
    return REPORTS[options.report](spark, options.dataset)


_ARGUMENTS = {
    "--feed": {"required": True, "help": "folder into which senders drop JSON files"},
    "--catalogue": {
        "required": True,
        "help": "CSV file, or folder of CSV files, with the specifications",
    },
    "--output": {"required": True, "help": "folder that holds the tables"},
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "database under which the catalog lists the tables",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild silver and gold from all landed records",
    },
    "--rule": {
        "action": "append",
        "default": [],
        "type": Rule.parse,
        "help": "a further rule: NAME=SQL condition",
    },
    "--max-files": {
        "type": int,
        "help": "take at most this many files per batch, instead of at most a terabyte",
    },
    "--by-edition": {
        "action": "store_true",
        "help": "join each record to the kept edition in force at its arrival",
    },
    "--infer-types": {
        "action": "store_true",
        "help": "type the catalogue's further columns by their values",
    },
    "--watch": {
        "action": "store_true",
        "help": "keep picking up new files until SIGINT or SIGTERM",
    },
    "--poll-seconds": {
        "type": float,
        "default": DEFAULT_POLL_SECONDS,
        "help": "how often to look for new files",
    },
    "--table": {"required": True, "help": "folder of the landed table"},
    "--format": {
        "default": "parquet",
        "help": "storage format of the landed table, as Spark's reader names it",
    },
    "--progress": {
        "required": True,
        "help": "folder in which to record the files that have been read",
    },
    "--schema": {
        "required": True,
        "help": "folder in which to remember the feed's columns",
    },
    "--target": {"required": True, "help": "folder of the compacted table"},
    "--dataset": {
        "required": True,
        "help": "the --output of the jobs, or a folder with feed_records.parquet etc.",
    },
    "--published-at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO instant; UTC if it has no zone",
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
    "files": {
        "nargs": "+",
        "help": "delivered files, by their paths or as the reports name them",
    },
    "gold": {"choices": [table.name for table in GOLD_TABLE_SPECS]},
    "job": {"choices": STREAMING_JOBS},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of: %(choices)s"},
}
_COMMANDS: dict[Callable[[SparkSession, Options], DataFrame | None], str] = {
    update: "--feed --catalogue --output --database --rule --max-files --by-edition --infer-types --full-refresh",
    watch: "--feed --catalogue --output --database --rule --max-files --by-edition --infer-types --poll-seconds",
    gold: "gold --output --database --save",
    metrics: "--output --database --save",
    runs: "--output --database --save",
    columns: "--output --database --save",
    backlog: "--feed --output --save",
    edition: "--catalogue --published-at --output --database",
    repair: "--catalogue --output --database --infer-types",
    withdraw: "files --output --database --rule",
    follow: "job --output --database",
    superseded: "--output --database",
    ingest: "--feed --table --progress --schema --watch --poll-seconds",
    check: "--table --format --save",
    fuel: "--table --format --save",
    makes: "--table --format --save",
    land: "--feed --output --database --watch --poll-seconds --save",
    monthly: "--table --target",
    report: "report --dataset --save",
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("carstrata").setLevel(logging.INFO)
    result = options.run(spark or build_session(), options)
    if result is None:
        return
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__,
            help=inspect.getdoc(handler),
            description=inspect.getdoc(handler),
        )
        subparser.set_defaults(run=handler, save=None)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _build_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.output, options.database)


def _build_medallion(spark: SparkSession, options: Options) -> Medallion:
    rules = [*SILVER_RULES, *options.rule]
    batch_limit = BatchLimit(max_files=options.max_files)
    warehouse = _build_warehouse(spark, options)
    return Medallion(
        warehouse,
        options.feed,
        options.catalogue,
        rules,
        batch_limit,
        options.by_edition,
        options.infer_types,
    )


def _run_until_stopped(
    job: RunningJob, poll_seconds: float, on_poll: Callable[[], None] = lambda: None
) -> None:
    """Block until the job fails, or until SIGINT or SIGTERM triggers a graceful shutdown."""
    stop_requested = threading.Event()
    for signal_number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signal_number, lambda *_: stop_requested.set())
    with job:
        while job.is_healthy() and not stop_requested.wait(poll_seconds):
            on_poll()
