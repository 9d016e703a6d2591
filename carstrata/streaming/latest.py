"""Maintain the latest report for each vehicle."""

from pyspark.sql import DataFrame

from carstrata.operators.rules import filter_valid_rows
from carstrata.schemas import ARRIVAL_ORDER, RECORD_TYPES
from carstrata.storage.tables import UpsertTable
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming.job import StreamJob

LATEST_TABLE_NAME = "vehicle_latest"


class LatestReportJob(StreamJob):
    """Upserts valid records into a table with one row per id.

    Records are ordered by event time (``sent_at``), with nulls treated as earliest and ties broken by arrival order.
    A late-arriving report therefore never overwrites a newer one, and batches may be processed in any order.
    """

    table: UpsertTable

    def __init__(self, records: DataFrame, warehouse: Warehouse):
        table = UpsertTable(
            *warehouse.place(
                LATEST_TABLE_NAME, "The latest valid report of each vehicle"
            ),
            columns=RECORD_TYPES,
            key=["id"],
            newest_by=["sent_at", *ARRIVAL_ORDER],
        )
        super().__init__(
            filter_valid_rows(records), table, warehouse.progress(LATEST_TABLE_NAME)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)
