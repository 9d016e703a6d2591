"""Silver layer storage. Data, rule metrics and checkpoints are versioned together as a generation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carstrata.functions.numbers import WIDENING_TYPES
from carstrata.operators.rules import RULE_COUNT_COLUMNS
from carstrata.schemas import SILVER_PARTITION_COLUMNS, SILVER_TYPES, quote_identifier
from carstrata.storage.location import Location, format_numbered_name
from carstrata.storage.logs import LogTable
from carstrata.storage.tables import (
    AppendTable,
    CommitMetadata,
    Commit,
    next_commit_number,
)
from carstrata.storage.warehouse import Warehouse

SILVER_TABLE_NAME = "silver_veicoli"

METRIC_TYPES = (
    {"batch_id": "bigint", "rule_name": "string", "n_read": "bigint"}
    | dict.fromkeys(RULE_COUNT_COLUMNS, "bigint")
    | {
        "finished_at": "timestamp",
        "duration_seconds": "double",
        "rows_per_second": "double",
    }
)

_GENERATION_PREFIX = "generation-"


class SilverTable(AppendTable):
    """The silver table. Rows matched to specifications are immutable.

    The few unmatched rows go in a separate partition so that a repair rewrites only those rows. A repair is
    a new commit that supersedes all earlier unmatched rows.
    """

    def __init__(self, folder: Location, warehouse: Warehouse):
        entry = warehouse.entry(
            SILVER_TABLE_NAME, "Valid reports with their specifications and classes"
        )
        super().__init__(folder, entry, SILVER_TYPES, partition_by=["matched"])
        self._files = entry.for_files()

    def read_writes(self, start_number: int, last_commit: Commit) -> DataFrame:
        """Read commits ``start_number`` through ``last_commit``, excluding rows superseded as of that commit."""
        return (
            self._scan(start_number, last_commit)
            .filter(_live_rows_predicate(last_commit, ends_there=True))
            .drop(*SILVER_PARTITION_COLUMNS)
        )

    def n_bronze_writes(self) -> int:
        """Return the number of bronze commits processed into silver."""
        metadata = self.notes()
        if metadata and "n_bronze_writes" not in metadata:
            raise ValueError(
                f"{self.folder} was filled from a stream and not from bronze; run a full refresh"
            )
        return metadata.get("n_bronze_writes", 0)

    def replace_unmatched(self, df: DataFrame, last_commit: Commit) -> None:
        """Atomically replace all unmatched rows through ``last_commit`` with ``df``."""
        # Pin the view to the last commit so it never shows both the repaired rows and the rows they replace.
        self._register(last_commit, ends_there=True)
        self._register(
            self._add(
                df,
                last_commit,
                lambda: {"last_repair": next_commit_number(last_commit)},
            )
        )

    def superseded(self) -> list[Location]:
        """List the partition directories of unmatched rows superseded by a repair."""
        last_repair_name = format_numbered_name(
            self.prefix, self.notes().get("last_repair", 0)
        )
        return [
            partition
            for partition in self.folder.children(f"{self.prefix}*/matched=false")
            if partition.parent.name < last_repair_name
        ]

    def _add(
        self,
        df: DataFrame,
        last_commit: Commit | None,
        metadata_fn: Callable[[], CommitMetadata],
    ) -> Commit:
        df = _cast_to_stored_types(df, last_commit.schema) if last_commit else df
        output_df = df.withColumns(
            {
                "write_no": F.lit(next_commit_number(last_commit)),
                "matched": F.col("has_specs"),
            }
        )
        return super()._add(output_df, last_commit, metadata_fn)

    def _read(self, last_commit: Commit) -> DataFrame:
        return self.read_writes(0, last_commit)

    def _register(self, last_commit: Commit, ends_there: bool = False) -> None:
        self._files.point_to(self.folder, last_commit.schema)
        columns = ", ".join(
            quote_identifier(name)
            for name in last_commit.schema.names
            if name not in SILVER_PARTITION_COLUMNS
        )
        self.entry.define_as(
            f"SELECT {columns} FROM {self._files.name} WHERE {_live_rows_predicate(last_commit, ends_there)}"
        )


def get_last_repair_number(commit: Commit) -> int:
    """Return the commit number of the latest repair as of a silver commit, or 0 if there is none."""
    return commit.notes.get("last_repair", 0)


def _cast_to_stored_types(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Upcast columns to the stored silver types, since inferred types may differ between catalogue loads."""
    casts = {}
    for name, source_type in df.dtypes:
        if name in stored_schema.names and source_type != (
            target_type := stored_schema[name].dataType.simpleString()
        ):
            if [
                dtype for dtype in WIDENING_TYPES if dtype in (source_type, target_type)
            ] != [source_type, target_type]:
                raise ValueError(
                    f"silver stores {name} as {target_type}, but it is now {source_type}; run a full refresh"
                )
            casts[name] = F.col(quote_identifier(name)).cast(target_type)
    return df.withColumns(casts)


def _live_rows_predicate(last_commit: Commit, ends_there: bool) -> str:
    """Build a SQL predicate for rows not superseded as of a commit. ``ends_there`` also excludes later commits."""
    condition = f"(has_specs OR write_no >= {get_last_repair_number(last_commit)})"
    return (
        f"write_no <= {last_commit.number} AND {condition}" if ends_there else condition
    )


class SilverStore:
    """The latest silver generation in a warehouse, or a new, empty generation if ``anew`` is set.

    Starting a new generation deletes nothing. The catalog points to the previous generation until the new
    one is fully loaded, and an interrupted load resumes on the next run.
    """

    def __init__(self, warehouse: Warehouse, anew: bool = False):
        self._generations = warehouse.root / SILVER_TABLE_NAME
        latest_dir = self._generations.last_child(f"{_GENERATION_PREFIX}*")
        generation_number = (
            int(latest_dir.name.removeprefix(_GENERATION_PREFIX)) + int(anew)
            if latest_dir
            else 0
        )
        generation_dir = self._generations / format_numbered_name(
            _GENERATION_PREFIX, generation_number
        )
        self.rows = SilverTable(generation_dir / "rows", warehouse)
        self.progress = generation_dir / "progress"
        self.metrics = LogTable(
            generation_dir / "metrics",
            warehouse.entry(
                f"{SILVER_TABLE_NAME}_metrics",
                "Rows that each rule of silver passed and dropped, per batch",
            ),
            METRIC_TYPES,
        )

    def superseded(self) -> list[Location]:
        """List older generations, plus this generation's orphaned staging paths and superseded partitions."""
        old_generations = self._generations.children(f"{_GENERATION_PREFIX}*")[:-1]
        return (
            old_generations
            + self.rows.folder.abandoned_attempts()
            + self.rows.superseded()
        )
