"""Daily aggregates per fuel type based on event time, updated as late records arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.classify import fuel_type, is_zero_emission
from carstrata.functions.dates import arrived_later_than, utc_day
from carstrata.operators.rules import filter_valid_rows
from carstrata.storage.tables import UpsertTable
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming.job import StatefulJob

DAILY_TABLE_NAME = "fuel_daily"
LATENESS_THRESHOLD = timedelta(hours=24)

# The state holds only four rows per day, and records are partially aggregated before the shuffle.
_STATE_PARTITIONS = 4


class DailyFuelJob(StatefulJob):
    """Upserts aggregates for only the UTC days affected by each batch.

    There is no watermark, because late records always count toward their event date, however old.
    """

    table: UpsertTable

    def __init__(self, records_df: DataFrame, warehouse: Warehouse):
        daily_df = (
            filter_valid_rows(records_df)
            .filter(F.isnotnull("sent_at"))
            .groupBy(utc_day("sent_at").alias("sent_day"), fuel_type())
            .agg(
                F.count("*").alias("n_records"),
                F.count_if(arrived_later_than(LATENESS_THRESHOLD)).alias("n_late"),
                F.count_if(is_zero_emission()).alias("n_zero_emissioni"),
                F.avg("emissioni_co2_gkm").alias("mean_co2"),
            )
        )
        table = UpsertTable(
            *warehouse.place(
                DAILY_TABLE_NAME,
                "Records and mean CO2 per day of sending and fuel type",
            ),
            columns=dict(daily_df.dtypes),
            key=["sent_day", "tipo_di_alimentazione"],
            # The count increases with every update, so the highest count identifies the latest row.
            newest_by=["n_records"],
        )
        super().__init__(
            daily_df, table, warehouse.progress(DAILY_TABLE_NAME), _STATE_PARTITIONS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)
