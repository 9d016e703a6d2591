"""Withdraw already processed source files by deleting their rows from the warehouse.

Only the Parquet files containing those rows are rewritten. Each replacement keeps the original file name, so
downstream consumers of bronze don't treat it as new input. The original is archived for auditing.

A withdrawal is fully staged in a numbered folder under ``_withdrawals`` before it is applied.
Applying it is idempotent, and an interrupted withdrawal is completed by the next withdrawal or update.
"""

import json
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstrata.operators.enrich import attach_specs, classify_records
from carstrata.operators.rules import SILVER_RULES, Rule, passes_all_rules
from carstrata.plans.gold import GoldLayer
from carstrata.schemas import quote_identifier
from carstrata.session import (
    can_broadcast,
    with_isolated_session,
    read_with_conf,
    run_concurrently,
)
from carstrata.sources.bronze import (
    BRONZE_FEED_TABLE_NAME,
    BronzeSource,
    BronzeTable,
    get_feed_table,
    get_specs_table,
)
from carstrata.storage.location import Location, format_numbered_name
from carstrata.storage.logs import current_log_timestamp
from carstrata.storage.scratch import materialize
from carstrata.storage.silver import SilverStore, SilverTable
from carstrata.storage.tables import AppendTable
from carstrata.storage.warehouse import Warehouse

_WITHDRAWALS = "_withdrawals"
_WITHDRAWAL = "withdrawal-"
_PLAN, _DONE = "plan.json", "done"
_LAYERS = ("bronze", "silver")
# Read one file per task: the partition size prevents splitting files, and the open cost prevents combining them.
_ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "256g",
    "spark.sql.files.openCostInBytes": "256g",
}


def withdraw_files(
    warehouse: Warehouse, files: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> None:
    """Delete all rows for each ``file_path`` from bronze and silver, and correct the rule metrics and gold tables.

    The metrics get one compensating row per rule, with negative counts and no batch id. ``rules`` must match those
    used to build silver. No other job may write concurrently, and side tables are left unchanged.
    """
    apply_pending_withdrawal(warehouse)
    files = materialize(files.select("file_path").distinct())
    bronze = get_feed_table(warehouse, BRONZE_FEED_TABLE_NAME)
    silver = SilverStore(warehouse).rows
    bronze_urls = _find_affected_files(bronze, files.toDF("@file_path"))
    if not bronze_urls:
        return
    silver_urls = _find_affected_files(silver, files)
    withdrawals_root = warehouse.root / _WITHDRAWALS
    with (
        withdrawals_root
        / format_numbered_name(
            _WITHDRAWAL, _get_last_withdrawal_number(withdrawals_root) + 1
        )
    ).staged() as folder:
        corrections, *_ = run_concurrently(
            warehouse.spark,
            lambda: _compute_metric_corrections(
                bronze, silver, get_specs_table(warehouse).read(), files, rules
            ),
            lambda: _rewrite_files(
                bronze, bronze_urls, files.toDF("@file_path"), folder / "bronze"
            ),
            lambda: _rewrite_files(silver, silver_urls, files, folder / "silver"),
        )
        (folder / _PLAN).write_text(
            json.dumps(
                {
                    "bronze": bronze_urls,
                    "silver": silver_urls,
                    "corrections": corrections,
                }
            )
        )
    apply_pending_withdrawal(warehouse)


def apply_pending_withdrawal(warehouse: Warehouse) -> None:
    """Apply the latest staged withdrawal, unless it has already been applied."""
    number = _get_last_withdrawal_number(warehouse.root / _WITHDRAWALS)
    folder = warehouse.root / _WITHDRAWALS / format_numbered_name(_WITHDRAWAL, number)
    if not number or (folder / _DONE).exists():
        return
    plan = json.loads((folder / _PLAN).read_text())
    for layer in _LAYERS:
        for part_index, url in enumerate(plan[layer]):
            _swap(
                Location(warehouse.spark, unquote(url)),
                folder / layer / f"@part={part_index}",
            )
    bronze = get_feed_table(warehouse, BRONZE_FEED_TABLE_NAME)
    silver = SilverStore(warehouse)
    bronze.recount()
    silver.metrics.record(number, plan["corrections"], _WITHDRAWAL)
    for table in (bronze, silver.rows, silver.metrics):
        table.register()
    GoldLayer(warehouse).refresh(silver.rows, anew=True)
    (folder / _DONE).write_text("")


def _get_last_withdrawal_number(withdrawals_root: Location) -> int:
    last_folder = withdrawals_root.last_child(f"{_WITHDRAWAL}*")
    return int(last_folder.name.removeprefix(_WITHDRAWAL)) if last_folder else 0


def _find_affected_files(table: AppendTable, files: DataFrame) -> list[str]:
    """Collect the URLs of the table's Parquet files with rows from ``files``; the driver lists them all anyway."""
    if not (last_commit := table.last_write()):
        return []
    df = table.spark.read.schema(last_commit.schema).parquet(
        table.folder.path, recursiveFileLookup=True
    )
    lineage_df = df.select(*files.columns, F.col("_metadata.file_path").alias("url"))
    lineage_df, files = (
        (lineage_df, F.broadcast(files))
        if can_broadcast(files)
        else (lineage_df.distinct(), files)
    )
    return sorted(
        row.url
        for row in lineage_df.join(files, files.columns)
        .select("url")
        .distinct()
        .collect()
    )


def _rewrite_files(
    table: AppendTable, urls: list[str], files: DataFrame, target: Location
) -> None:
    """Write each data file's remaining rows to a single file, in a partition named after its index in ``urls``.

    The task that reads a file writes its replacement. Rows are shuffled only if ``files`` is too large to broadcast.
    """
    if not urls:
        return
    spark = table.spark
    schema = table.last_write().schema

    def scan_files(session: SparkSession) -> DataFrame:
        return (
            session.read.schema(schema)
            .parquet(*map(unquote, urls))
            .withColumn("@url", F.col("_metadata.file_path"))
        )

    parts_df = spark.createDataFrame(
        list(enumerate(urls)), "`@part` int, `@url` string"
    )
    if can_broadcast(files):
        stored_df = read_with_conf(spark, _ONE_FILE_PER_TASK_CONF, scan_files).join(
            F.broadcast(parts_df), "@url"
        )
        remaining_df = stored_df.join(F.broadcast(files), files.columns, "left_anti")
    else:
        stored_df = scan_files(spark).join(F.broadcast(parts_df), "@url")
        remaining_df = stored_df.join(
            files, files.columns, "left_anti"
        ).repartitionById(len(urls), "@part")
    output_df = remaining_df.select(
        *(
            quote_identifier(name)
            for name in schema.names
            if name not in table.partition_by
        ),
        "@part",
    )
    with_isolated_session(output_df).write.option("maxRecordsPerFile", 0).parquet(
        target.path, partitionBy="@part"
    )


def _swap(stored: Location, part: Location) -> None:
    """Archive a data file and, if any rows remain, move its replacement into place."""
    archived = part / "original"
    if not archived.exists():
        part.make_folder()
        stored.rename_to(archived)
    for replacement in part.children("*.parquet"):
        replacement.rename_to(stored)


def _compute_metric_corrections(
    bronze: BronzeTable,
    silver: SilverTable,
    specs: DataFrame,
    files: DataFrame,
    rules: Sequence[Rule],
) -> list[dict]:
    """Return compensating rows that subtract the withdrawn files' counts from the rule metrics.

    Kept rows are counted in silver. Dropped rows are counted by revalidating the bronze records silver has processed.
    """
    if not (n_commits := silver.n_bronze_writes()):
        return []
    processed_df = BronzeSource(bronze).of_writes(range(n_commits))
    withdrawn_df = materialize(processed_df.join(files, "file_path", "left_semi"))
    failure_counts = (
        F.count_if(~passed)
        for passed in (passes_all_rules(rules), *(rule.is_met() for rule in rules))
    )
    n_dropped, *failures_per_rule = (
        classify_records(attach_specs(withdrawn_df, specs)).agg(*failure_counts).first()
    )
    n_kept = silver.read().join(files, "file_path", "left_semi").count()
    n_checked = n_kept + n_dropped
    shared_metrics = {
        "n_read": -withdrawn_df.count(),
        "n_checked": -n_checked,
        "n_dropped": -n_dropped,
        "n_kept": -n_kept,
    }
    return [
        shared_metrics
        | {
            "rule_name": rule.name,
            "n_passed": n_failed - n_checked,
            "n_failed": -n_failed,
            "finished_at": current_log_timestamp(),
        }
        for rule, n_failed in zip(rules, failures_per_rule, strict=True)
    ]
