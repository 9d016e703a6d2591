"""Ingest a directory of line-delimited JSON files into a bronze table."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sums
from carstrata.functions.json_lines import (
    field_text,
    find_unknown_keys,
    with_json_fields,
)
from carstrata.functions.text import is_not_blank
from carstrata.schemas import FEED_TYPES
from carstrata.sources.bronze import METADATA_TYPES, BronzeTable, get_feed_table
from carstrata.sources.files import (
    DEFAULT_LIMIT,
    BatchLimit,
    line_position,
    stream_lines,
)
from carstrata.storage.location import Location, format_numbered_name
from carstrata.storage.logs import LogTable, current_log_timestamp
from carstrata.storage.tables import CommitMetadata
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming.job import (
    DEFAULT_POLL_SECONDS,
    AfterBatchCallback,
    RunningJob,
    StreamJob,
)

log = logging.getLogger(__name__)

# JSON keys allowed as column names. Spark is case-insensitive, so "Marca" would collide with "marca".
COLUMN_NAME_PATTERN = r"^[a-z0-9_]+\z"

RUN_TYPES = {
    "run_no": "int",
    "n_processed": "bigint",
    "n_total": "bigint",
    "new_columns": "array<string>",
    "finished_at": "timestamp",
}


@dataclass(frozen=True)
class IngestReport:
    """Summary of one run: records written across all batches, the table's final row count, and columns added."""

    n_processed: int
    n_total: int
    new_columns: tuple[str, ...]


class FeedSchema:
    """The inferred feed columns, persisted between runs. Each schema version is stored in a separate file."""

    def __init__(self, folder: Location):
        self.folder = folder

    def columns(self) -> list[str]:
        """Return the known columns in the order they were added."""
        latest_file = self.folder.last_child("columns-*.json")
        return json.loads(latest_file.read_text()) if latest_file else []

    def widen(self, lines: DataFrame) -> list[str]:
        """Add new keys from valid lines to the schema, most frequent first, and return them."""
        known = self.columns()
        added = [
            row.key
            for row in sorted(
                _find_new_keys(lines, known).collect(),
                key=lambda row: (-row["count"], row.key),
            )
        ]
        if added:
            with (
                self.folder
                / f"{format_numbered_name('columns-', len(known + added))}.json"
            ).staged() as staging:
                staging.write_text(json.dumps(known + added))
            log.info("new feed columns: %s", ", ".join(added))
        return added


class FeedIngest(StreamJob):
    """Appends each file under ``source`` to a bronze table exactly once, including pre-existing files.

    Source files are left in place, so several jobs can consume one directory independently. Each completed run is
    recorded in the ``runs`` log, if provided.

    The schema evolves before a batch is committed, so new keys need no restart and their first values are not lost.
    Schema inference takes an extra pass. After a batch with no new keys, the next is written optimistically
    without that pass, and rewritten only if schema drift is detected.
    """

    table: BronzeTable

    def __init__(
        self,
        source: str,
        table: BronzeTable,
        progress: Location,
        schema: Location,
        limit: BatchLimit = DEFAULT_LIMIT,
        runs: LogTable | None = None,
    ):
        super().__init__(
            stream_lines(table.spark, source, limit).filter(is_not_blank("line_text")),
            table,
            progress,
        )
        self.source = Location(table.spark, source).path
        self.schema = FeedSchema(schema)
        self.runs = runs
        table.folder.make_folder()

    @classmethod
    def into(
        cls,
        warehouse: Warehouse,
        name: str,
        source: str,
        limit: BatchLimit = DEFAULT_LIMIT,
    ) -> FeedIngest:
        """Create an ingest job for the named warehouse table, with its own checkpoint, schema and run log."""
        table = get_feed_table(warehouse, name)
        schema = warehouse.root / "_schema" / name
        return cls(
            source,
            table,
            warehouse.progress(name),
            schema,
            limit,
            get_run_log(warehouse, name),
        )

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        source: str,
        table: str,
        progress: str,
        schema: str,
        limit: BatchLimit = DEFAULT_LIMIT,
    ) -> FeedIngest:
        """Create a standalone ingest job with the given table, checkpoint and schema locations."""
        bronze = BronzeTable(Location(spark, table))
        return cls(
            source, bronze, Location(spark, progress), Location(spark, schema), limit
        )

    def run(self, after_batch: AfterBatchCallback | None = None) -> IngestReport:
        """Ingest all currently available files, block until done, and return a run summary."""
        n_rows_before = self.table.row_count()
        n_columns_before = len(self.schema.columns())
        self.drain(after_batch)
        n_total = self.table.row_count()
        report = IngestReport(
            n_total - n_rows_before,
            n_total,
            tuple(self.schema.columns()[n_columns_before:]),
        )
        log.info(
            "stored %d records in %s, which now holds %d",
            report.n_processed,
            self.table.folder,
            n_total,
        )
        if self.runs:
            run_no = (self.runs.last_number() or 0) + 1
            self.runs.record(
                run_no,
                [
                    {"run_no": run_no, "finished_at": current_log_timestamp()}
                    | asdict(report)
                ],
            )
            self.runs.register()
        return report

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        known = self.schema.columns()
        if self.table.notes().get("keys_are_settled"):
            try:
                self._append(batch_df, batch_id, known, added=None)
                return
            except _SchemaDriftGuard:
                log.info("batch %d has new keys and is written again", batch_id)
        self._append(batch_df, batch_id, known, added=self.schema.widen(batch_df))

    def _append(
        self,
        batch_df: DataFrame,
        batch_id: int,
        known: list[str],
        added: list[str] | None,
    ) -> None:
        """Write a batch with the known and added columns; ``added`` is None if schema inference was skipped."""
        columns = known + (added or [])
        n_rows_before = self.table.row_count()
        observation = Observation()
        count_exprs = [
            F.count("*").alias("n_rows"),
            F.count_if(_has_unknown_key(columns)).alias("n_lacking"),
        ]

        def build_metadata() -> CommitMetadata:
            metrics = observation.get
            if metrics["n_lacking"] and added is None:
                raise _SchemaDriftGuard
            is_stable = not added and not metrics["n_lacking"]
            return {
                "source": self.source,
                "n_rows": n_rows_before + metrics["n_rows"],
                "keys_are_settled": is_stable,
            }

        self.table.append(
            _to_bronze_rows(batch_df, columns).observe(observation, *count_exprs),
            batch_id,
            build_metadata,
        )


class _SchemaDriftGuard(Exception):
    """Raised to abort a commit when the batch needs columns that are missing from the schema."""


def ingest_feed(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    schema: str,
    limit: BatchLimit = DEFAULT_LIMIT,
) -> IngestReport:
    """Ingest the JSON files under ``source`` that earlier runs have not processed, then stop."""
    return FeedIngest.at(spark, source, table, progress, schema, limit).run()


def watch_feed(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    schema: str,
    poll_seconds: float = DEFAULT_POLL_SECONDS,
) -> RunningJob:
    """Like ``ingest_feed``, but keep ingesting new files in the background. Concurrent table reads are safe."""
    return FeedIngest.at(spark, source, table, progress, schema).start(poll_seconds)


def get_run_log(warehouse: Warehouse, name: str) -> LogTable:
    """Return the ingest run log for the named bronze table."""
    return LogTable(
        *warehouse.place(
            f"{name}_runs", f"What each run of the ingest added to {name}"
        ),
        RUN_TYPES,
    )


def get_column_history(table: BronzeTable, runs: DataFrame) -> DataFrame:
    """Return each source column with the run that added it and the number of rows that populate it.

    ``added_in_run`` is null for columns added by a continuous job or an interrupted run.
    """
    added = runs.select(
        F.explode("new_columns").alias("column_name"),
        F.col("run_no").alias("added_in_run"),
    )
    return added.join(table.column_fill(), "column_name", "right")


def _find_new_keys(lines: DataFrame, known: list[str]) -> DataFrame:
    """Return each unknown ``key`` that is a valid column name, with the ``count`` of valid lines containing it."""
    # Usually few lines have an unknown key, so only those are fully parsed.
    candidates = lines.select(
        "line_text", F.explode(F.array(find_unknown_keys(known))).alias("keys")
    )
    valid_lines = with_json_fields(candidates.filter(F.size("keys") > 0)).filter(
        F.isnotnull("fields")
    )
    key_counts = (
        valid_lines.groupBy("keys").count().withColumn("key", F.explode("keys"))
    )
    return (
        key_counts.filter(F.col("key").rlike(COLUMN_NAME_PATTERN))
        .groupBy("key")
        .agg(*sums("count"))
    )


def _to_bronze_rows(lines: DataFrame, columns: list[str]) -> DataFrame:
    is_malformed = F.isnull("fields")
    needs_raw_line = is_malformed | ~F.size(find_unknown_keys(columns)).eqNullSafe(0)
    parsed_df = with_json_fields(lines, columns).select(
        F.col("arrived_at").alias("@arrived_at"),
        F.col("file_path").alias("@file_path"),
        line_position().alias("@line_no"),
        is_malformed.alias("@is_broken"),
        F.when(needs_raw_line, F.col("line_text")).alias("@line_text"),
        F.col("fields").alias("@fields"),
        # Measures are cast to double anyway, so only ids and names need full precision.
        *(
            field_text(name, FEED_TYPES[name] != "double").alias(name)
            for name in columns
            if name in FEED_TYPES
        ),
    )
    # Strings are much cheaper to pass to the JVM than Column objects, and there may be thousands of columns.
    source_exprs = [
        name if name in FEED_TYPES else f"`@fields`.`{name}`" for name in columns
    ]
    return parsed_df.selectExpr(
        *(f"`{name}`" for name in METADATA_TYPES), *source_exprs
    )


def _has_unknown_key(columns: list[str]) -> Column:
    """Flag bronze rows with an unknown key that is a valid column name. Only the few retained raw lines are checked."""
    return ~F.col("@is_broken") & F.exists(
        find_unknown_keys(columns, "@line_text"),
        lambda key: key.rlike(COLUMN_NAME_PATTERN),
    )
