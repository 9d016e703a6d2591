"""Readers for datasets, the input folders for reports.

A dataset provides the five tables in ``DATASET_TABLES``. It is either the current state of the warehouse maintained
by the medallion job, or an archive that stores each table as a ``<name>.parquet`` file or folder.
"""

from pyspark.sql import DataFrame, SparkSession

from carstrata.schemas import EDITION_TYPES, RECORD_TYPES, SPEC_TYPES, to_ddl
from carstrata.sources.bronze import (
    BRONZE_EDITIONS_TABLE_NAME,
    BRONZE_FEED_TABLE_NAME,
    BRONZE_SPECS_TABLE_NAME,
    BronzeTable,
)
from carstrata.sources.files import read_numbered_lines, stream_parquet
from carstrata.storage.location import Location
from carstrata.storage.tables import AppendTable, SnapshotTable

DATASET_TABLES = {
    # Landed records, typed but not validated.
    "feed_records": RECORD_TYPES,
    # Raw lines from the landing folder's JSON files.
    "feed_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "arrived_at": "timestamp",
        "line_text": "string",
    },
    # A single catalogue snapshot, typed but not validated.
    "vehicle_specs": SPEC_TYPES,
    # Successive editions of the catalogue, each a full snapshot.
    "spec_editions": EDITION_TYPES,
    # Raw lines from the catalogue's CSV files, including headers.
    "spec_lines": {"file_path": "string", "line_no": "bigint", "line_text": "string"},
}


def get_archive_path(archive: str, table_name: str) -> str:
    """Return the path of a table within an archive."""
    return f"{str(archive).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    """Read a table from a warehouse or archive dataset."""
    column_types = DATASET_TABLES[table_name]
    if feed := _find_bronze_feed(spark, dataset):
        return _read_warehouse_table(feed, table_name).select(*column_types)
    return spark.read.schema(to_ddl(column_types)).parquet(
        get_archive_path(dataset, table_name)
    )


def read_records_and_specs(
    spark: SparkSession, dataset: str
) -> tuple[DataFrame, DataFrame]:
    """Read the landed records and the catalogue that they are joined to."""
    return read_table(spark, dataset, "feed_records"), read_table(
        spark, dataset, "vehicle_specs"
    )


def stream_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the landed records as a stream."""
    if feed := _find_bronze_feed(spark, dataset):
        return feed.record_stream().select(*RECORD_TYPES)
    return stream_parquet(
        spark, get_archive_path(dataset, "feed_records"), to_ddl(RECORD_TYPES)
    )


def get_landed_path(spark: SparkSession, dataset: str) -> str:
    """Return the storage path of the landed records."""
    feed = _find_bronze_feed(spark, dataset)
    return feed.folder.path if feed else get_archive_path(dataset, "feed_records")


def _find_bronze_feed(spark: SparkSession, dataset: str) -> BronzeTable | None:
    """Return the bronze feed table, or None if the dataset is not a warehouse."""
    folder = Location(spark, dataset) / BRONZE_FEED_TABLE_NAME
    return BronzeTable(folder) if folder.exists() else None


def _read_warehouse_table(feed: BronzeTable, table_name: str) -> DataFrame:
    root = feed.folder.parent
    specs = SnapshotTable(root / BRONZE_SPECS_TABLE_NAME)
    readers = {
        "feed_records": feed.records,
        "vehicle_specs": specs.read,
        "spec_editions": AppendTable(
            root / BRONZE_EDITIONS_TABLE_NAME, columns=EDITION_TYPES
        ).read,
        # Bronze tables record their source path in commit metadata, and leave the source files in place.
        "feed_lines": lambda: read_numbered_lines(feed.spark, feed.notes()["source"]),
        "spec_lines": lambda: read_numbered_lines(feed.spark, specs.notes()["source"]),
    }
    return readers[table_name]()
