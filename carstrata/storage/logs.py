"""Log tables that record job runs and batches."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from carstrata.schemas import to_ddl
from carstrata.storage.location import Location, format_numbered_name
from carstrata.storage.warehouse import CatalogEntry

_ENTRY_PREFIX = "entry-"


class LogTable:
    """A log of small, numbered entries. Each entry is one JSON Lines file, written without a Spark job."""

    def __init__(
        self, folder: Location, entry: CatalogEntry, columns: Mapping[str, str]
    ):
        self.folder = folder
        self.entry = entry
        self.schema = to_ddl(columns)
        folder.make_folder()

    def last_number(self) -> int | None:
        """Return the latest entry number, or None if there are no entries."""
        latest_file = self.folder.last_child(f"{_ENTRY_PREFIX}*.json")
        return (
            int(latest_file.name.removeprefix(_ENTRY_PREFIX).removesuffix(".json"))
            if latest_file
            else None
        )

    def record(
        self, number: int, rows: Sequence[Mapping], prefix: str = _ENTRY_PREFIX
    ) -> None:
        """Write an entry unless one with the same prefix and number already exists."""
        target = self.folder / f"{format_numbered_name(prefix, number)}.json"
        if not target.exists():
            with target.staged() as staging:
                staging.write_text("".join(json.dumps(row) + "\n" for row in rows))

    def read(self) -> DataFrame:
        """Read the rows of all log entries."""
        return self.folder.spark.read.schema(self.schema).json(self.folder.path)

    def register(self) -> None:
        """Create or update the table's catalog entry."""
        self.entry.point_to(self.folder, StructType.fromDDL(self.schema), "json")


def current_log_timestamp() -> str:
    """Return the current UTC time as an ISO 8601 string for log timestamp columns."""
    return datetime.now(UTC).isoformat(timespec="milliseconds")
