"""Append, snapshot and upsert tables, stored as one numbered directory per commit."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carstrata.operators.joins import prefilter_by_batch_ids
from carstrata.schemas import to_ddl
from carstrata.storage.location import Location, format_numbered_name
from carstrata.storage.warehouse import CatalogEntry

CommitMetadata = dict[str, Any]

# A commit directory only becomes visible once complete, so it needs no _SUCCESS marker.
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class Commit:
    """A completed write. The table schema and commit metadata are stored next to the data in ``_receipt.json``."""

    folder: Location
    number: int
    schema: StructType
    notes: CommitMetadata

    @classmethod
    def load(cls, commit_dir: Location) -> Commit:
        """Load a commit from its directory."""
        commit_info = json.loads((commit_dir / "_receipt.json").read_text())
        return cls(
            commit_dir,
            commit_info["number"],
            StructType.fromJson(commit_info["schema"]),
            commit_info["notes"],
        )

    def save_receipt(self, staging_dir: Location) -> None:
        """Write ``_receipt.json`` to the staging directory."""
        commit_info = {
            "number": self.number,
            "schema": self.schema.jsonValue(),
            "notes": self.notes,
        }
        (staging_dir / "_receipt.json").write_text(json.dumps(commit_info))


class Table(ABC):
    """Base class for single-writer tables stored as a directory of numbered commits.

    ``columns`` defines the schema of the empty DataFrame returned before the first commit.
    """

    prefix: str

    def __init__(
        self,
        folder: Location,
        entry: CatalogEntry | None = None,
        columns: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = folder.spark
        self.folder = folder
        self.entry = entry
        self.columns = columns
        self.partition_by = list(partition_by)
        self._last: Commit | None = None

    def last_write(self) -> Commit | None:
        """Return the latest commit, or None if there is none.

        Streams call this on every batch, so the growing directory is only listed again if the cached commit is stale.
        """
        cached_commit = self._last
        if (
            cached_commit is None
            or self.folder_of(cached_commit.number + 1).exists()
            or not cached_commit.folder.exists()
        ):
            commit_dir = self.folder.last_child(f"{self.prefix}*")
            self._last = Commit.load(commit_dir) if commit_dir else None
        return self._last

    def notes(self) -> CommitMetadata:
        """Return the latest commit metadata. Each key carries forward until a later commit overwrites it."""
        last_commit = self.last_write()
        return last_commit.notes if last_commit else {}

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later commits don't affect the result."""
        if last_commit := self.last_write():
            return self._read(last_commit)
        if self.columns is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return self.spark.range(0).select().to(StructType.fromDDL(to_ddl(self.columns)))

    def register(self) -> None:
        """Create or update the table's catalog entry."""
        if self.entry and (last_commit := self.last_write()):
            self._register(last_commit)

    def folder_of(self, commit_number: int) -> Location:
        """Return the directory for a commit number, whether or not it exists yet."""
        return self.folder / format_numbered_name(self.prefix, commit_number)

    def _publish(
        self,
        df: DataFrame,
        schema: StructType,
        last_commit: Commit | None,
        metadata_fn: Callable[[], CommitMetadata],
    ) -> Commit:
        """Write ``df`` as the commit after ``last_commit``, failing if a concurrent writer commits first."""
        commit_number = next_commit_number(last_commit)
        commit_dir = self.folder_of(commit_number)
        with commit_dir.staged() as staging_dir:
            df.write.options(**_NO_SUCCESS_MARKER).parquet(
                staging_dir.path, partitionBy=self.partition_by
            )
            commit = Commit(
                commit_dir,
                commit_number,
                schema.toNullable(),
                (last_commit.notes if last_commit else {}) | metadata_fn(),
            )
            commit.save_receipt(staging_dir)
        self._last = commit
        return commit

    @abstractmethod
    def _read(self, last_commit: Commit) -> DataFrame: ...

    @abstractmethod
    def _register(self, last_commit: Commit) -> None: ...


class SnapshotTable(Table):
    """A table that is fully replaced on each write. Readers see the previous version until the new one is committed."""

    prefix = "version-"

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> Commit:
        """Replace the table's contents with ``df``, which may be derived from the current version."""
        commit = self._publish(df, df.schema, self.last_write(), lambda: metadata or {})
        if self.entry:
            self._register(commit)
        return commit

    def _read(self, last_commit: Commit) -> DataFrame:
        return self.spark.read.schema(last_commit.schema).parquet(
            last_commit.folder.path
        )

    def _register(self, last_commit: Commit) -> None:
        self.entry.point_to(last_commit.folder, last_commit.schema)


class AppendTable(Table):
    """An append-only streaming sink that tracks the last batch ID to make writes idempotent.

    Committed files are immutable, so the table can also be used as a streaming source.
    Columns may vary between batches; missing columns are read as null.
    """

    prefix = "append-"

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return self.notes().get("batch_id", -1) >= batch_id

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        metadata_fn: Callable[[], CommitMetadata] = dict,
    ) -> Commit:
        """Append a batch. Replaying the last committed batch is a no-op.

        ``metadata_fn`` is called after the data is written, and its result is committed atomically with the data.
        If it raises, nothing is committed.
        """
        last_commit = self.last_write()
        if last_commit and last_commit.notes["batch_id"] == batch_id:
            return last_commit
        if last_commit and last_commit.notes["batch_id"] > batch_id:
            raise ValueError(
                f"{self.folder} is beyond batch {batch_id}; has the stream's progress been set back?"
            )
        return self._add(
            df, last_commit, lambda: {"batch_id": batch_id} | metadata_fn()
        )

    def _add(
        self,
        df: DataFrame,
        last_commit: Commit | None,
        metadata_fn: Callable[[], CommitMetadata],
    ) -> Commit:
        current_schema = last_commit.schema if last_commit else StructType()
        merged_schema = StructType(
            [
                *current_schema,
                *(
                    field
                    for field in df.schema
                    if field.name not in current_schema.names
                ),
            ]
        )
        return self._publish(df, merged_schema, last_commit, metadata_fn)

    def _scan(self, start_number: int, last_commit: Commit) -> DataFrame:
        """Read commits from ``start_number`` onward. A partial scan lists only the requested commit directories."""
        folders = (
            map(self.folder_of, range(start_number, last_commit.number + 1))
            if start_number
            else [self.folder]
        )
        # Spark treats scans of the same directory as equal even if their file listings differ, and may reuse one
        # result for both. This otherwise ignored option distinguishes the table versions.
        reader = self.spark.read.schema(last_commit.schema).option(
            "asOfWrite", last_commit.number
        )
        return reader.parquet(
            *(folder.path for folder in folders), recursiveFileLookup=True
        )

    def _read(self, last_commit: Commit) -> DataFrame:
        return self._scan(0, last_commit)

    def _register(self, last_commit: Commit) -> None:
        self.entry.point_to(self.folder, last_commit.schema)


class UpsertTable(AppendTable):
    """A merge-on-read table that keeps the row with the greatest ``newest_by`` value for each ``key``.

    Rewriting every key on each batch would scale with table size. Instead, each batch appends its latest row
    per key, readers deduplicate across commits, and the table is compacted every ``fold_every`` batches.
    """

    def __init__(
        self,
        folder: Location,
        entry: CatalogEntry | None = None,
        *,
        columns: Mapping[str, str],
        key: Sequence[str],
        newest_by: Sequence[str],
        fold_every: int = 64,
    ):
        super().__init__(folder, entry, columns)
        self.key = list(key)
        self.fold_every = fold_every
        # Structs compare field by field. Use a SQL expression so the catalog view can reuse it.
        sort_columns = [
            *newest_by,
            *(name for name in columns if name not in {*key, *newest_by}),
        ]
        self._winner = f"max(struct({', '.join(sort_columns)})) AS winner"
        self._unpacked = [name if name in key else f"winner.{name}" for name in columns]

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert new keys and update existing ones. Replaying a committed batch leaves the table unchanged."""
        source_df = df.select(*self.columns)
        last_commit = self.last_write()
        first_live_number = last_commit.notes["first_live"] if last_commit else 0
        if next_commit_number(last_commit) - first_live_number >= self.fold_every:
            source_df, first_live_number = source_df.unionByName(
                self.candidates()
            ), next_commit_number(last_commit)
        self.append(
            self._winners(source_df),
            batch_id,
            lambda: {"first_live": first_live_number},
        )

    def candidates(self) -> DataFrame:
        """Read the live commits without deduplicating, returning at most ``fold_every`` rows per key."""
        last_commit = self.last_write()
        return (
            self._scan(last_commit.notes["first_live"], last_commit)
            if last_commit
            else self.read()
        )

    def read_keys_of(self, batch_df: DataFrame) -> DataFrame:
        """Look up the latest stored row for each key in ``batch_df``. The key must include ``id``."""
        keys_df = batch_df.select(*self.key).distinct()
        return self._winners(
            prefilter_by_batch_ids(self.candidates(), batch_df).join(
                keys_df, self.key, "left_semi"
            )
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Partial aggregation before the shuffle avoids skew from hot keys."""
        return df.groupBy(*self.key).agg(F.expr(self._winner)).select(*self._unpacked)

    def _read(self, last_commit: Commit) -> DataFrame:
        return self._winners(self._scan(last_commit.notes["first_live"], last_commit))

    def _register(self, last_commit: Commit) -> None:
        files_entry = self.entry.for_files()
        key_sql = ", ".join(self.key)
        files_entry.point_to(self.folder, last_commit.schema)
        first_live_name = self.folder_of(last_commit.notes["first_live"]).name
        live_rows_sql = f"{files_entry.name} WHERE substring_index(_metadata.file_path, '/', -2) >= '{first_live_name}'"
        dedup_sql = (
            f"SELECT {key_sql}, {self._winner} FROM {live_rows_sql} GROUP BY {key_sql}"
        )
        self.entry.define_as(f"SELECT {', '.join(self._unpacked)} FROM ({dedup_sql})")


def next_commit_number(last_commit: Commit | None) -> int:
    """Return the next commit number, starting from 0."""
    return last_commit.number + 1 if last_commit else 0
