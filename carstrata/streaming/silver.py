"""Enrich and validate the stream of ingested records and append it to the silver table."""

import logging
import time
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sums
from carstrata.operators.enrich import attach_specs_to_batch, classify_records
from carstrata.operators.joins import join_settings
from carstrata.operators.rules import (
    RULE_COUNT_COLUMNS,
    SILVER_RULES,
    Rule,
    enforce_rules,
)
from carstrata.schemas import SILVER_TYPES
from carstrata.session import with_isolated_session, settings
from carstrata.sources.bronze import BronzeSource
from carstrata.storage.logs import current_log_timestamp
from carstrata.storage.silver import SilverStore, SilverTable
from carstrata.storage.tables import CommitMetadata, Commit
from carstrata.streaming.job import AfterBatchCallback, StreamJob

log = logging.getLogger(__name__)

# Joins one batch of records to specifications, adding their columns and has_specs.
# It persists the batch if it needs multiple passes; the caller is responsible for unpersisting it.
Enrichment = Callable[[DataFrame], DataFrame]


def current_catalogue(read_specs: Callable[[], DataFrame]) -> Enrichment:
    """Return an enrichment that reloads the catalogue for each batch, so replacing it needs no restart."""
    return lambda records: attach_specs_to_batch(records, read_specs())


class SilverWriter:
    """Enriches and classifies batches of records and appends the valid rows to silver.

    Each batch is read from its source once. Rules are evaluated after the join. Counts, duration and throughput
    go to the metrics table and the log as soon as each batch is committed, so a running job can be monitored.
    """

    def __init__(self, enrich: Enrichment, silver: SilverStore, rules: Sequence[Rule]):
        self.enrich = enrich
        self.table: SilverTable = silver.rows
        self.metrics = silver.metrics
        self.rules = rules

    def store(
        self, batch_df: DataFrame, batch_id: int, metadata: CommitMetadata | None = None
    ) -> None:
        """Write one batch with optional extra commit metadata. Replaying the last batch leaves its commit unchanged."""
        with settings(batch_df.sparkSession, join_settings(batch_df)):
            commit = self._append(batch_df, batch_id, metadata or {})
        self._publish_metrics()
        for row in commit.notes["metrics"]:
            log.info("silver: %s", row)

    def register(self) -> None:
        """Update the catalog entries for the silver and metrics tables."""
        self.table.register()
        self.metrics.register()

    def rule_totals(self) -> DataFrame:
        """Return each rule's counts summed over all batches, or zeros if there are no batches yet."""
        rule_names = F.explode(F.lit([rule.name for rule in self.rules])).alias(
            "rule_name"
        )
        metrics_df = self.metrics.read().unionByName(
            self.table.spark.range(1).select(rule_names), allowMissingColumns=True
        )
        return metrics_df.groupBy("rule_name").agg(*sums(*RULE_COUNT_COLUMNS)).fillna(0)

    def _append(
        self, batch_df: DataFrame, batch_id: int, metadata: CommitMetadata
    ) -> Commit:
        start_time = time.monotonic()
        observation = Observation()
        records = batch_df.observe(observation, F.count("*").alias("n_read"))
        try:
            valid_df, get_rule_counts = enforce_rules(
                classify_records(self.enrich(records)), self.rules
            )
            # Repairs need to distinguish extra catalogue columns from source columns.
            extra_columns = {
                *valid_df.columns,
                *self.table.notes().get("further_columns", []),
            } - {*batch_df.columns, *SILVER_TYPES}

            def build_metadata() -> CommitMetadata:
                throughput = _build_throughput_metrics(
                    _get_input_row_count(observation, records),
                    time.monotonic() - start_time,
                )
                metrics = [
                    {"batch_id": batch_id} | counts | throughput
                    for counts in get_rule_counts()
                ]
                return {
                    "metrics": metrics,
                    "further_columns": sorted(extra_columns),
                } | metadata

            return self.table.append(
                valid_df.withColumn("repaired", F.lit(False)), batch_id, build_metadata
            )
        finally:
            records.unpersist()

    def _publish_metrics(self) -> None:
        """Copy metrics from the commit metadata, so they stay consistent with the data after an interruption."""
        if metadata := self.table.notes():
            self.metrics.record(metadata["batch_id"], metadata["metrics"])


class SilverJob(SilverWriter, StreamJob):
    """Loads silver from any stream of ingested records."""

    def __init__(
        self,
        records: DataFrame,
        enrich: Enrichment,
        silver: SilverStore,
        rules: Sequence[Rule] = SILVER_RULES,
    ):
        StreamJob.__init__(self, records, silver.rows, silver.progress)
        SilverWriter.__init__(self, enrich, silver, rules)


class BronzeToSilver(SilverWriter):
    """Incrementally loads silver from a bronze table, at a cost independent of the table's history.

    A file stream would list all of bronze on each trigger and track every file. Instead, each silver commit
    records how many bronze commits it covers, and only later ones are read.
    """

    def __init__(
        self,
        records: BronzeSource,
        enrich: Enrichment,
        silver: SilverStore,
        rules: Sequence[Rule] = SILVER_RULES,
    ):
        super().__init__(enrich, silver, rules)
        self.records = records

    def drain(self, after_batch: AfterBatchCallback | None = None) -> None:
        """Process all new bronze commits, calling ``after_batch`` with each batch id."""
        self._publish_metrics()
        batches = self.records.batches_from(self.table.n_bronze_writes())
        if not self.table.last_write() and not self.records.table.last_write():
            # Initialize the silver schema, including catalogue columns, even before any records arrive.
            batches = [(self.records.of_writes(range(0)), 0)]
        for batch_id, (batch_df, n_commits) in enumerate(
            batches, start=self.table.notes().get("batch_id", -1) + 1
        ):
            self.store(
                with_isolated_session(batch_df),
                batch_id,
                {"n_bronze_writes": n_commits},
            )
            if after_batch:
                after_batch(batch_id)
        self.register()


def _get_input_row_count(observation: Observation, batch_df: DataFrame) -> int:
    """Return the batch's row count, avoiding another scan of its source where possible."""
    try:
        return batch_df.count() if batch_df.is_cached else observation.get["n_read"]
    except (KeyError, Py4JJavaError):
        # When a shuffle is empty, AQE prunes all upstream operators along with their observations.
        return batch_df.count()


def _build_throughput_metrics(n_read: int, seconds: float) -> dict:
    return {
        "n_read": n_read,
        "finished_at": current_log_timestamp(),
        "duration_seconds": seconds,
        "rows_per_second": n_read / seconds,
    }
