"""Reports on a dataset's catalogue."""

from pyspark.sql import DataFrame, SparkSession

from carstrata.catalogue.editions import compute_edition_changes, compute_price_index
from carstrata.catalogue.history import SpecHistory
from carstrata.catalogue.lines import find_invalid_lines, infer_column_types
from carstrata.sources.datasets import read_table
from carstrata.storage.warehouse import Warehouse

__all__ = [
    "spec_edition_changes",
    "spec_faulty_lines",
    "spec_history_merge",
    "spec_price_index",
    "specs_schema_inference",
]


def specs_schema_inference(spark: SparkSession, dataset: str) -> DataFrame:
    """Infer the CSV catalogue's column types from all values."""
    return infer_column_types(read_table(spark, dataset, "spec_lines"))


def spec_faulty_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """List the CSV lines with the wrong field count, unparseable numbers or an incomplete join key."""
    return find_invalid_lines(read_table(spark, dataset, "spec_lines"))


def spec_edition_changes(spark: SparkSession, dataset: str) -> DataFrame:
    """List the keys added, removed or changed in each catalogue edition."""
    return compute_edition_changes(read_table(spark, dataset, "spec_editions"))


def spec_price_index(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute a like-for-like list price index for each make across editions."""
    return compute_price_index(read_table(spark, dataset, "spec_editions"))


def spec_history_merge(spark: SparkSession, dataset: str) -> DataFrame:
    """Merge the editions into an SCD Type 2 history with validity periods."""
    history = SpecHistory(Warehouse.scratch(spark))
    history.merge(read_table(spark, dataset, "spec_editions"))
    return history.table.read()
