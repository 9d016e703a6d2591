"""Run the streaming jobs once over a dataset's ingested records, using a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from carstrata.schemas import DERIVED_TYPES, FEED_COLUMNS, SPEC_MEASURES
from carstrata.sources.datasets import read_table, stream_records
from carstrata.storage.silver import SilverStore
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming.quarantine import QuarantineJob
from carstrata.streaming.silver import SilverJob, current_catalogue

__all__ = ["silver_quarantine", "silver_rule_metrics", "silver_vehicles"]


def build_silver(spark: SparkSession, dataset: str) -> SilverJob:
    """Run the silver job until all of the dataset's records are processed."""
    enrich = current_catalogue(lambda: read_table(spark, dataset, "vehicle_specs"))
    job = SilverJob(
        stream_records(spark, dataset), enrich, SilverStore(Warehouse.scratch(spark))
    )
    job.drain()
    return job


def silver_vehicles(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the silver table and return the valid records with their specifications and classifications."""
    return (
        build_silver(spark, dataset)
        .table.read()
        .select(*FEED_COLUMNS, *SPEC_MEASURES, *DERIVED_TYPES)
    )


def silver_rule_metrics(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the passed and dropped row counts for each silver validation rule."""
    return build_silver(spark, dataset).rule_totals()


def silver_quarantine(spark: SparkSession, dataset: str) -> DataFrame:
    """Quarantine the records that fail silver validation and return them with their failed rules."""
    job = QuarantineJob(stream_records(spark, dataset), Warehouse.scratch(spark))
    job.drain()
    return job.table.read().select(
        "file_path", "line_no", *FEED_COLUMNS, "failed_rules"
    )
