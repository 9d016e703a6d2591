"""Deduplicate reports, regardless of how often or how late they are resent."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstrata.schemas import REPORT_TYPES
from carstrata.session import get_shuffle_partitions
from carstrata.shipping import ship_package
from carstrata.storage.tables import AppendTable
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming.job import StatefulJob

DISTINCT_REPORTS_TABLE_NAME = "distinct_reports"

# This many report digests take about 1 GB in a state store.
_REPORTS_PER_STATE_STORE = 20_000_000
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class DropResendsJob(StatefulJob):
    """Appends previously unseen reports, deduplicating by payload regardless of source file.

    A watermark cannot be used because duplicates may arrive arbitrarily late. Instead, a 32-byte digest of every
    report is kept in the RocksDB state store, where each batch looks up only its own keys. An anti-join against
    the target table would scan the full history on every batch.

    The state partition count is fixed by the first run. It is sized for ``expected_reports`` over the table's
    lifetime, with at least one partition per core. If omitted, the session's shuffle partition count is used.
    """

    def __init__(
        self,
        records: DataFrame,
        warehouse: Warehouse,
        expected_reports: int | None = None,
    ):
        spark = warehouse.spark
        ship_package(spark)
        reports = records.select(*REPORT_TYPES, _report_hash())
        new_reports = (
            reports.mapInArrow(_deduplicate_within_partition, reports.schema)
            .dropDuplicates(["digest"])
            .drop("digest")
        )
        if expected_reports is None:
            n_partitions = get_shuffle_partitions(spark)
        else:
            n_partitions = max(
                spark.sparkContext.defaultParallelism,
                math.ceil(expected_reports / _REPORTS_PER_STATE_STORE),
            )
        table = AppendTable(
            *warehouse.place(
                DISTINCT_REPORTS_TABLE_NAME, "Each report once, without its resends"
            ),
            REPORT_TYPES,
        )
        super().__init__(
            new_reports,
            table,
            warehouse.progress(DISTINCT_REPORTS_TABLE_NAME),
            n_partitions,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)

    def _settings(self) -> dict[str, str]:
        return super()._settings() | _ROCKSDB_STATE_CONF


def _report_hash() -> Column:
    """Return the SHA-256 of a report as JSON, which keys non-null values by name. Adding 0 normalizes -0.0 to 0.0."""
    templates = {"double": "{0} + 0d AS {0}", "timestamp": "unix_micros({0}) AS {0}"}
    fields_sql = ", ".join(
        templates.get(dtype, "{0}").format(name) for name, dtype in REPORT_TYPES.items()
    )
    return F.expr(f"unhex(sha2(to_json(struct({fields_sql})), 256))").alias("digest")


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to avoid hot-key skew. Spark does not do this for streams."""
    for batch in batches:
        yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
