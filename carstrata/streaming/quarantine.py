"""Quarantine records that fail validation so that dropped rows can be audited."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carstrata.operators.rules import SILVER_RULES, Rule, filter_invalid_rows
from carstrata.storage.tables import AppendTable
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming.job import StreamJob

QUARANTINE_TABLE_NAME = "silver_quarantine"


class QuarantineJob(StreamJob):
    """Appends each invalid record to the quarantine table unchanged, adding a ``failed_rules`` column."""

    def __init__(
        self,
        records: DataFrame,
        warehouse: Warehouse,
        rules: Sequence[Rule] = SILVER_RULES,
    ):
        invalid_df = filter_invalid_rows(records, rules)
        table_args = warehouse.place(
            QUARANTINE_TABLE_NAME,
            "Reports that silver drops, with the rules they break",
        )
        super().__init__(
            invalid_df,
            AppendTable(*table_args, dict(invalid_df.dtypes)),
            warehouse.progress(QUARANTINE_TABLE_NAME),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)
