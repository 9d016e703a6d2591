"""Alerts for vehicles whose fuel type changes between consecutive records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.classify import fuel_type
from carstrata.operators.ordering import with_previous
from carstrata.operators.rules import filter_valid_rows
from carstrata.schemas import ARRIVAL_ORDER
from carstrata.storage.tables import AppendTable, UpsertTable
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming.job import StreamJob

FUEL_CHANGES_TABLE_NAME = "fuel_type_flips"
LAST_FUEL_TYPE_TABLE_NAME = "last_fuel_type"

_RECORD_TYPES = {
    "file_path": "string",
    "line_no": "bigint",
    "id": "bigint",
    "arrived_at": "timestamp",
}
_ALERT_TYPES = _RECORD_TYPES | {
    "previous_arrived_at": "timestamp",
    "previous_type": "string",
    "new_type": "string",
}


class FuelFlipJob(StreamJob):
    """Appends an alert for each valid record whose fuel type differs from the vehicle's previous record.

    A vehicle's fuel type is fixed, so a change usually indicates a missing value. Batches must be in arrival
    order. Each vehicle's latest record is kept in a separate state table for comparison with the next batch.
    """

    def __init__(self, records_df: DataFrame, warehouse: Warehouse):
        alerts_table = AppendTable(
            *warehouse.place(
                FUEL_CHANGES_TABLE_NAME, "Reports that change a vehicle's fuel type"
            ),
            _ALERT_TYPES,
        )
        fuel_types_df = filter_valid_rows(records_df).select(
            *_RECORD_TYPES, fuel_type().alias("fuel_type")
        )
        super().__init__(
            fuel_types_df, alerts_table, warehouse.progress(FUEL_CHANGES_TABLE_NAME)
        )
        self.last_types = UpsertTable(
            *warehouse.place(
                LAST_FUEL_TYPE_TABLE_NAME, "The fuel type in each vehicle's last report"
            ),
            columns=_RECORD_TYPES | {"fuel_type": "string"},
            key=["id"],
            newest_by=ARRIVAL_ORDER,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.last_types.has_batch(batch_id):
            return
        # Write alerts first, since they depend on the state from before this batch.
        self.table.append(
            _detect_fuel_type_changes(
                batch_df.persist(), self.last_types.read_keys_of(batch_df)
            ),
            batch_id,
        )
        self.last_types.upsert(batch_df, batch_id)

    def register(self) -> None:
        super().register()
        self.last_types.register()


def _detect_fuel_type_changes(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return fuel type changes. State adds at most one row per ID, so range partitions sampled from the batch stay balanced."""
    new_df = batch_df.withColumn("is_new", F.lit(True))
    history_df = new_df.distinct().unionByName(
        state_df.withColumn("is_new", F.lit(False))
    )
    # A window or stateful function keyed by ID would send all records for a hot key to a single task.
    lagged_df = with_previous(
        history_df, ["id", *ARRIVAL_ORDER, "is_new"], ["fuel_type"], sample_from=new_df
    )
    fuel_type_changed = (F.col("previous.id") == F.col("id")) & (
        F.col("previous.fuel_type") != F.col("fuel_type")
    )
    return lagged_df.filter(F.col("is_new") & fuel_type_changed).select(
        *_RECORD_TYPES,
        F.col("previous.arrived_at").alias("previous_arrived_at"),
        F.col("previous.fuel_type").alias("previous_type"),
        F.col("fuel_type").alias("new_type"),
    )
