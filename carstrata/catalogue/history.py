"""Catalogue history, which preserves earlier prices when the source file is replaced."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstrata.catalogue.editions import (
    as_timestamp,
    get_edition_timestamps,
    filter_editions_at,
)
from carstrata.functions.dates import epoch_micros
from carstrata.operators.enrich import deduplicate_specs
from carstrata.schemas import SPEC_MEASURES, VEHICLE_KEY, VEHICLE_KEY_TYPES
from carstrata.sources.bronze import get_editions_table
from carstrata.storage.tables import SnapshotTable
from carstrata.storage.warehouse import Warehouse

HISTORY_TABLE = "spec_history"

_HISTORY_TYPES = (
    VEHICLE_KEY_TYPES
    | {"valid_from": "timestamp", "valid_to": "timestamp"}
    | dict.fromkeys(SPEC_MEASURES, "double")
    | {"is_current": "boolean"}
)


class SpecHistory:
    """SCD Type 2 table with one row per key and run of consecutive editions that contain it with the same values.

    A row is valid from the first edition in its run until the edition after the run, and is current if there is none.
    """

    def __init__(self, warehouse: Warehouse):
        table_args = warehouse.place(
            HISTORY_TABLE, "Specifications with their periods of validity"
        )
        self.table = SnapshotTable(*table_args, _HISTORY_TYPES)

    def merge(self, editions: DataFrame) -> None:
        """Merge the given editions one at a time, oldest first, skipping those already merged."""
        for edition_ts in get_edition_timestamps(editions):
            self._merge_one(filter_editions_at(editions, [edition_ts]), edition_ts)

    def _merge_one(self, edition: DataFrame, edition_ts: int) -> None:
        merged_timestamps = self.table.notes().get("editions", [])
        if edition_ts in merged_timestamps:
            return
        if merged_timestamps and edition_ts < merged_timestamps[-1]:
            raise ValueError(
                "an edition can't be merged after a newer one; build the history anew from all editions"
            )
        history = _merge_edition(self.table.read(), edition, as_timestamp(edition_ts))
        self.table.replace(history, {"editions": [*merged_timestamps, edition_ts]})


def store_edition(
    warehouse: Warehouse, specs: DataFrame, published_at: datetime
) -> None:
    """Store a catalogue as the edition for ``published_at`` and merge it into the history. Idempotent."""
    editions = get_editions_table(warehouse)
    edition_ts = epoch_micros(published_at)
    # The timestamp is used as the batch id, so the table itself detects duplicate writes.
    if editions.has_batch(edition_ts + 1):
        raise ValueError(f"an edition newer than {published_at} is stored already")
    editions.append(
        specs.select(as_timestamp(edition_ts).alias("published_at"), "*"), edition_ts
    )
    editions.register()
    SpecHistory(warehouse).merge(editions.read())


def _merge_edition(
    history: DataFrame, edition: DataFrame, published_at: Column
) -> DataFrame:
    """Return the history with the edition merged in. Closed periods pass through without a shuffle."""
    measures = F.struct(*SPEC_MEASURES)
    current = history.filter("is_current").select(
        *VEHICLE_KEY, "valid_from", measures.alias("old")
    )
    incoming = deduplicate_specs(edition, VEHICLE_KEY).select(
        *VEHICLE_KEY, measures.alias("new")
    )
    has_changed = ~F.col("old").eqNullSafe(F.col("new"))
    existing_period = _period_struct(
        F.col("valid_from"), F.when(has_changed, published_at), F.col("old")
    )
    new_period = _period_struct(
        published_at, F.lit(None), F.when(has_changed, F.col("new"))
    )
    periods = (
        current.join(incoming, list(VEHICLE_KEY), "full")
        .select(*VEHICLE_KEY, F.inline(F.array(existing_period, new_period)))
        .filter(F.isnotnull("figures"))
        .select(
            *VEHICLE_KEY,
            "valid_from",
            "valid_to",
            "figures.*",
            F.isnull("valid_to").alias("is_current"),
        )
    )
    return history.filter(~F.col("is_current")).unionByName(periods)


def _period_struct(valid_from: Column, valid_to: Column, measures: Column) -> Column:
    return F.struct(
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        measures.alias("figures"),
    )
