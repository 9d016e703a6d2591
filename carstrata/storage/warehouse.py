"""Warehouse directory layout and table registration in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from carstrata.storage.location import Location
from carstrata.storage.scratch import new_scratch_folder

DEFAULT_DATABASE = "carstrata"


class CatalogEntry:
    """The name and description of a table or view in the Spark catalog.

    Tables are external: dropping an entry leaves the data in place, and the next run recreates it.
    Altering a table makes Spark list all its files, so jobs that only add files leave the entry unchanged.
    """

    def __init__(self, spark: SparkSession, name: str, description: str):
        self.spark = spark
        self.name = name
        self.description = description
        self._listed_columns: set[str] = set()
        self._target: str | None = None

    def point_to(
        self, folder: Location, schema: StructType, file_format: str = "parquet"
    ) -> None:
        """Create or update an external table over all files under ``folder``, adding any missing columns."""
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name):
            catalog.createTable(
                self.name,
                folder.path,
                file_format,
                schema,
                self.description,
                recursiveFileLookup="true",
            )
        else:
            if folder.path == self._target:
                self._forget_listing()
            else:
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(folder.path)}"
                )
            self._add_missing_columns(schema)
        self._target, self._listed_columns = folder.path, set(schema.names)

    def define_as(self, query: str) -> None:
        """Create or replace a view defined by ``query``."""
        if query != self._target or not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} COMMENT {_quote_literal(self.description)} AS {query}"
            )
        self._target = query

    def for_files(self) -> CatalogEntry:
        """Return the entry for the ``<name>_files`` table that backs this view."""
        return CatalogEntry(
            self.spark,
            f"{self.name}_files",
            f"The files behind {self.name}, superseded ones included",
        )

    def _forget_listing(self) -> None:
        """Invalidate this session's cached file listing. PySpark's ``refreshTable`` would relist the files eagerly."""
        session_state = self.spark._jsparkSession.sessionState()
        session_state.catalog().refreshTable(
            session_state.sqlParser().parseTableIdentifier(self.name)
        )

    def _add_missing_columns(self, schema: StructType) -> None:
        if self._listed_columns.issuperset(schema.names):
            return
        existing_columns = {
            row.col_name for row in self.spark.sql(f"DESCRIBE {self.name}").collect()
        }
        missing_fields = StructType(
            [
                field
                for field in schema.toNullable()
                if field.name not in existing_columns
            ]
        )
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({missing_fields.toDDL()})"
            )


class Warehouse:
    """Tables stored at ``<root>/<name>`` and registered in the catalog as ``<database>.<name>``."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ):
        if not database.isidentifier():
            raise ValueError(f"{database!r} can't be the name of a database")
        self.spark = spark
        self.root = Location(spark, root)
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal((self.root / '_catalog').path)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch storage for runs that don't need persistent output."""
        scratch_dir = new_scratch_folder(spark)
        return cls(spark, scratch_dir.path, database=scratch_dir.name)

    def place(self, name: str, description: str) -> tuple[Location, CatalogEntry]:
        """Return a table's directory and catalog entry."""
        return self.root / name, self.entry(name, description)

    def entry(self, name: str, description: str) -> CatalogEntry:
        """Return a table's catalog entry."""
        return CatalogEntry(self.spark, f"{self.database}.{name}", description)

    def progress(self, name: str) -> Location:
        """Return the checkpoint location for the stream that writes to a table."""
        return self.root / "_progress" / name


def _quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
