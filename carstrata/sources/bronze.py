"""Bronze tables holding the raw feed and catalogue.

The feed table has one row per non-blank line and one string column per key that senders have used. Storing strings
avoids lossy casts and type changes between batches. Ingestion metadata columns are prefixed
with "@", which is not allowed at the start of a sender's column name.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carstrata.functions.numbers import build_column_casts
from carstrata.schemas import (
    ARRIVAL_TYPES,
    EDITION_TYPES,
    SILVER_PARTITION_COLUMNS,
    RECORD_TYPES,
    REPORT_TYPES,
    SILVER_TYPES,
    SPEC_TYPES,
    to_ddl,
)
from carstrata.sources.files import (
    DEFAULT_LIMIT,
    BatchLimit,
    read_catalogue,
    read_parquet,
    stream_parquet,
)
from carstrata.storage.location import Location
from carstrata.storage.tables import AppendTable, SnapshotTable, next_commit_number
from carstrata.storage.warehouse import CatalogEntry, Warehouse

BRONZE_FEED_TABLE_NAME = "bronze_consumi"
BRONZE_SPECS_TABLE_NAME = "bronze_specifiche"
BRONZE_EDITIONS_TABLE_NAME = "spec_editions"

METADATA_TYPES = {
    "@arrived_at": "timestamp",
    "@file_path": "string",
    # Strictly increasing within a file, so it orders and identifies its records. May start at any value and have gaps.
    "@line_no": "bigint",
    # True if the line is not a single JSON object.
    "@is_broken": "boolean",
    # The raw line if it is malformed or has a key with no corresponding column; otherwise null.
    "@line_text": "string",
}


class BronzeTable(AppendTable):
    """A table of raw lines ingested from the feed."""

    def __init__(self, folder: Location, entry: CatalogEntry | None = None):
        super().__init__(folder, entry, METADATA_TYPES)

    def row_count(self) -> int:
        """Return the row count from commit metadata, without scanning data files."""
        return self.notes().get("n_rows", 0)

    def records(self, column_types: dict[str, str] = REPORT_TYPES) -> DataFrame:
        """Read the table as typed landed records, with ``is_broken``. Keys that no sender has used yet are null."""
        return _to_typed_records(
            self.read().to(StructType.fromDDL(_build_raw_schema(column_types))),
            column_types,
        )

    def record_stream(
        self,
        column_types: dict[str, str] = REPORT_TYPES,
        limit: BatchLimit = DEFAULT_LIMIT,
    ) -> DataFrame:
        """Return ``records`` as a stream that emits each stored row once."""
        self.folder.make_folder()
        return _to_typed_records(
            stream_parquet(
                self.spark, self.folder.path, _build_raw_schema(column_types), limit
            ),
            column_types,
        )

    def backfill(self, records: DataFrame) -> None:
        """Backfill an empty table with records landed elsewhere. Ingestion can then append to it."""
        if self.last_write():
            raise ValueError(f"{self.folder} isn't empty")
        string_cols = {name: F.col(name).cast("string") for name in REPORT_TYPES}
        string_cols["sent_at"] = F.date_format(
            "sent_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
        )
        bronze_df = records.select(
            *(F.col(name).alias(f"@{name}") for name in ARRIVAL_TYPES),
            F.lit(False).alias("@is_broken"),
            F.lit(None).cast("string").alias("@line_text"),
            *(expr.alias(name) for name, expr in string_cols.items()),
        )
        self.append(bronze_df, -1, lambda: {"n_rows": records.count()})

    def recount(self) -> None:
        """Refresh the row count metadata with an empty commit if rows have been deleted."""
        if (n_rows := self.read().count()) != self.row_count():
            self._add(
                self.read().limit(0), self.last_write(), lambda: {"n_rows": n_rows}
            )

    def column_fill(self) -> DataFrame:
        """Return non-null and null counts for each sender-provided column."""
        bronze_df = self.read()
        data_cols = [name for name in bronze_df.columns if name not in METADATA_TYPES]
        # One aggregate per column would be slow to compile for a table with thousands of columns.
        not_null_flags = F.expr(
            "array(" + ", ".join(f"isnotnull(`{name}`)" for name in data_cols) + ")"
        ).cast("array<boolean>")
        return (
            bronze_df.select(F.posexplode(not_null_flags).alias("place", "is_filled"))
            .groupBy("place")
            .agg(
                F.count_if("is_filled").alias("n_filled"),
                F.count_if(~F.col("is_filled")).alias("n_null"),
            )
            .select(
                F.split(F.lit(",".join(data_cols)), ",")[F.col("place")].alias(
                    "column_name"
                ),
                "n_filled",
                "n_null",
            )
        )


@dataclass(frozen=True)
class BronzeSource:
    """A bronze table used as the source for silver, with a batch size limit."""

    table: BronzeTable
    limit: BatchLimit = DEFAULT_LIMIT

    def of_writes(self, commit_numbers: range) -> DataFrame:
        """Read the records from the given commits, without listing or opening any others.

        Includes power, top speed and price as fallbacks for vehicles that lack them in the catalogue. Extra columns
        added by senders are read as strings, and are excluded only if they collide with a silver column name.
        """
        last_commit = self.table.last_write()
        reserved_cols = {
            *SILVER_TYPES,
            *SILVER_PARTITION_COLUMNS,
            *METADATA_TYPES,
            "is_broken",
        }
        extra_cols = [
            name
            for name in (last_commit.schema.names if last_commit else [])
            if name not in reserved_cols and name[0] != "_"
        ]
        column_types = REPORT_TYPES | SPEC_TYPES | dict.fromkeys(extra_cols, "string")
        paths = [
            self.table.folder_of(commit_number).path for commit_number in commit_numbers
        ]
        return _to_typed_records(
            read_parquet(self.table.spark, paths, _build_raw_schema(column_types)),
            column_types,
        ).drop("is_broken")

    def batches_from(self, start_commit: int) -> Iterator[tuple[DataFrame, int]]:
        """Yield batches of records from ``start_commit`` onwards, each paired with the next commit number.

        A batch ends with the commit that reaches the size limit.
        """
        end_commit = next_commit_number(self.table.last_write())
        batch_size = 0
        for commit_number in range(start_commit, end_commit):
            folder = self.table.folder_of(commit_number)
            batch_size += (
                len(folder.children("*.parquet"))
                if self.limit.max_files
                else folder.size()
            )
            if (
                batch_size >= (self.limit.max_files or self.limit.max_bytes)
                or commit_number + 1 == end_commit
            ):
                yield self.of_writes(
                    range(start_commit, commit_number + 1)
                ), commit_number + 1
                start_commit, batch_size = commit_number + 1, 0


def read_landed(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read landed records from a path holding either a bronze table or typed records in any Spark-readable format."""
    bronze = BronzeTable(Location(spark, path))
    if table_format == "parquet" and bronze.last_write():
        return bronze.records()
    reader = spark.read.format(table_format)
    # Pass a schema for Spark's built-in file formats to skip schema inference. Table formats store their own.
    reader = (
        reader.schema(to_ddl(RECORD_TYPES))
        if table_format in ("csv", "json", "orc", "parquet")
        else reader
    )
    return reader.load(path)


def get_feed_table(warehouse: Warehouse, table_name: str) -> BronzeTable:
    """Return the warehouse's bronze feed table with the given name."""
    return BronzeTable(
        *warehouse.place(
            table_name, "Consumption and performance reports, as the senders wrote them"
        )
    )


def get_specs_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the bronze catalogue table."""
    return SnapshotTable(
        *warehouse.place(
            BRONZE_SPECS_TABLE_NAME,
            "Technical specifications, as the catalogue lists them",
        )
    )


def get_editions_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of catalogue editions."""
    return AppendTable(
        *warehouse.place(BRONZE_EDITIONS_TABLE_NAME, "Every edition of the catalogue"),
        EDITION_TYPES,
    )


def load_specs(
    warehouse: Warehouse, catalogue_path: str, infer_types: bool = False
) -> DataFrame:
    """Read the CSV files at a path with ``read_catalogue``, overwrite the catalogue table, and return its contents."""
    table = get_specs_table(warehouse)
    source_path = Location(warehouse.spark, catalogue_path).path
    table.replace(
        read_catalogue(warehouse.spark, catalogue_path, infer_types),
        {"source": source_path},
    )
    return table.read()


def _build_raw_schema(column_types: dict[str, str]) -> str:
    return to_ddl(dict.fromkeys(column_types, "string") | METADATA_TYPES)


def _to_typed_records(raw_df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    typed_df = raw_df.drop("@line_text").withColumns(build_column_casts(column_types))
    return typed_df.withColumnsRenamed(
        {name: name.removeprefix("@") for name in METADATA_TYPES}
    )
