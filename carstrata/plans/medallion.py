"""Medallion pipeline: process the JSON feed and the CSV catalogue through bronze, silver and gold."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carstrata.catalogue.editions import edition_in_force
from carstrata.operators.enrich import check_spec_columns
from carstrata.operators.rules import SILVER_RULES, Rule
from carstrata.plans.gold import GOLD_TABLE_SPECS, GoldLayer
from carstrata.plans.withdrawal import apply_pending_withdrawal
from carstrata.schemas import RECORD_TYPES, quote_identifier
from carstrata.session import run_concurrently
from carstrata.sources.bronze import (
    BRONZE_FEED_TABLE_NAME,
    BRONZE_SPECS_TABLE_NAME,
    BronzeSource,
    get_editions_table,
    load_specs,
    get_specs_table,
)
from carstrata.sources.files import (
    DEFAULT_LIMIT,
    BatchLimit,
    compute_folder_fingerprint,
)
from carstrata.storage.silver import SILVER_TABLE_NAME, SilverStore, SilverTable
from carstrata.storage.warehouse import DEFAULT_DATABASE, Warehouse
from carstrata.streaming.ingest import FeedIngest, IngestReport
from carstrata.streaming.job import DEFAULT_POLL_SECONDS, AfterBatchCallback, RunningJob
from carstrata.streaming.silver import BronzeToSilver, SilverJob, current_catalogue

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = "struct<column_name: string, stored_type: string, n_filled: bigint, n_null: bigint, value_sum: double>"


class SilverGoldPipeline:
    """Builds silver and gold from a catalogue and landed records, read from either a stream or bronze.

    Existing silver rows keep the specifications they were written with. ``full_refresh`` resets silver, its
    checkpoint and its rule metrics, so every landed record is reprocessed with the current catalogue and rules.
    With ``by_edition``, ``read_specs`` returns dated editions, and each record uses the one in effect on arrival.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: DataFrame | BronzeSource,
        read_specs: Callable[[], DataFrame],
        rules: Sequence[Rule] = SILVER_RULES,
        full_refresh: bool = False,
        by_edition: bool = False,
    ):
        enrich = (
            edition_in_force(read_specs)
            if by_edition
            else current_catalogue(read_specs)
        )
        job_cls = BronzeToSilver if isinstance(source, BronzeSource) else SilverJob
        self.silver = job_cls(
            source, enrich, SilverStore(warehouse, anew=full_refresh), rules
        )
        self.gold = GoldLayer(warehouse)

    def update(self, after_silver_batch: AfterBatchCallback | None = None) -> None:
        """Append all new records to silver, then refresh the gold tables."""
        self.silver.drain(after_silver_batch)
        self.gold.refresh(self.silver.table)

    def update_batch_by_batch(self) -> None:
        """Like ``update``, but merge each batch into the gold tables as soon as it is committed to silver."""
        self.silver.drain(self._merge_batch)
        if not self.gold.table.last_write():
            self.gold.refresh(self.silver.table)

    def _merge_batch(self, batch_id: int) -> None:
        self.gold.refresh(self.silver.table)
        log.info("gold covers silver up to batch %d", batch_id)


class Medallion:
    """Builds all six warehouse tables from a folder of JSON files and the CSV catalogue.

    Bronze and silver are checkpointed independently, so an interrupted run resumes without losing or
    duplicating rows. With ``by_edition``, silver takes its specifications from the warehouse's stored
    editions instead of the current catalogue. With ``infer_types``, the types of the catalogue's extra
    columns are inferred instead of defaulting to string.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: str,
        catalogue: str,
        rules: Sequence[Rule] = SILVER_RULES,
        limit: BatchLimit = DEFAULT_LIMIT,
        by_edition: bool = False,
        infer_types: bool = False,
    ):
        self.warehouse = warehouse
        self.catalogue = catalogue
        self.rules = rules
        self.limit = limit
        self.by_edition = by_edition
        self.infer_types = infer_types
        self.ingest = FeedIngest.into(warehouse, BRONZE_FEED_TABLE_NAME, feed, limit)
        self._loaded_fingerprint: int | None = None

    def update(
        self,
        full_refresh: bool = False,
        after_silver_batch: AfterBatchCallback | None = None,
    ) -> IngestReport:
        """Process the files that are new since the last run, then stop."""
        apply_pending_withdrawal(self.warehouse)
        report, _ = run_concurrently(
            self.warehouse.spark, self.ingest.run, self._load_specs
        )
        self._refinery(full_refresh).update(after_silver_batch)
        return report

    def start(self, poll_seconds: float = DEFAULT_POLL_SECONDS) -> RunningJob:
        """Run continuously, polling for new files and processing each batch through all layers."""
        apply_pending_withdrawal(self.warehouse)
        self.load_specs_if_changed()
        silver_gold = self._refinery(full_refresh=False)
        if self.ingest.table.last_write():
            # Catch up first, in case a previous run was interrupted between layers.
            silver_gold.update()
        return self.ingest.start(poll_seconds, lambda batch_id: silver_gold.update())

    def load_specs_if_changed(self) -> None:
        """Load the catalogue if its files changed since the last call. A running job uses it from its next batch."""
        fingerprint = compute_folder_fingerprint(self.warehouse.spark, self.catalogue)
        if fingerprint != self._loaded_fingerprint:
            self._load_specs()
            self._loaded_fingerprint = fingerprint

    def table_sizes(self) -> DataFrame:
        """Return ``n_rows`` per table. Gold tables also get ``sum_n_veicoli``, which must equal silver's row count."""
        tables = {
            BRONZE_FEED_TABLE_NAME: self.ingest.table,
            BRONZE_SPECS_TABLE_NAME: get_specs_table(self.warehouse),
            SILVER_TABLE_NAME: SilverStore(self.warehouse).rows,
        }
        gold_df = GoldLayer(self.warehouse).stacked()
        n_rows = F.count("*").alias("n_rows")
        total = F.zeroifnull(F.sum("n_veicoli")).alias("sum_n_veicoli")
        size_dfs = {name: table.read().agg(n_rows) for name, table in tables.items()}
        size_dfs |= {
            spec.name: gold_df.filter(F.col("gold_table") == spec.name).agg(
                n_rows, total
            )
            for spec in GOLD_TABLE_SPECS
        }
        labelled_dfs = [
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in size_dfs.items()
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
        )

    def _load_specs(self) -> None:
        spec_cols = load_specs(self.warehouse, self.catalogue, self.infer_types).columns
        check_spec_columns(spec_cols, [*RECORD_TYPES, *self.ingest.schema.columns()])

    def _refinery(self, full_refresh: bool) -> SilverGoldPipeline:
        source = BronzeSource(self.ingest.table, self.limit)
        specs_table = (
            get_editions_table(self.warehouse)
            if self.by_edition
            else get_specs_table(self.warehouse)
        )
        return SilverGoldPipeline(
            self.warehouse,
            source,
            specs_table.read,
            self.rules,
            full_refresh,
            self.by_edition,
        )


def run_medallion(
    spark: SparkSession,
    feed: str,
    catalogue: str,
    output: str,
    database: str = DEFAULT_DATABASE,
    full_refresh: bool = False,
    infer_types: bool = False,
) -> IngestReport:
    """Bring the six tables under ``output`` up to date with the JSON feed and the CSV catalogue."""
    return Medallion(
        Warehouse(spark, output, database), feed, catalogue, infer_types=infer_types
    ).update(full_refresh)


def count_by_class(silver_df: DataFrame) -> DataFrame:
    """Count silver rows by fuel type, power class and zero-emission flag."""
    grouped = silver_df.groupBy(
        "tipo_di_alimentazione", "classe_potenza", "zero_emissioni"
    )
    return grouped.count().withColumnRenamed("count", "n_rows")


def summarize_extra_columns(silver: SilverTable) -> DataFrame:
    """Return the data type, non-null count, null count and sum of each extra catalogue column in silver."""
    silver_df = silver.read()
    extra_cols = silver.notes().get("further_columns", [])

    def summarize_column(name: str) -> Column:
        column = F.col(quote_identifier(name))
        dtype = silver_df.schema[name].dataType.simpleString()
        total = F.lit(None) if dtype == "string" else F.sum(column.cast("double"))
        return F.struct(
            F.lit(name),
            F.lit(dtype),
            F.count(column),
            F.count_if(column.isNull()),
            total,
        ).cast(_SUMMARY_SCHEMA)

    summaries = F.array([summarize_column(name) for name in extra_cols]).cast(
        f"array<{_SUMMARY_SCHEMA}>"
    )
    return silver_df.agg(summaries.alias("summaries")).select(F.inline("summaries"))
