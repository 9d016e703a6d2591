"""Gold tables: silver aggregated by fuel type, make and power class."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carstrata.functions.means import TOTAL_PARTS, rounded_mean
from carstrata.operators.totals import merge_totals, compute_totals
from carstrata.storage.silver import SilverTable, get_last_repair_number
from carstrata.storage.tables import CommitMetadata, SnapshotTable
from carstrata.storage.warehouse import Warehouse

# Means published in the gold tables: output column -> (silver measure, decimal places).
MEANS = {
    "potenza_media_cv": ("potenza_cv", 1),
    "media_0_100_s": ("accelerazione_0_100_s", 1),
    "media_velocita_max": ("velocita_max_kmh", 1),
    "media_prezzo_eur": ("prezzo_base_eur", 0),
    "media_consumo_misto": ("consumo_misto_wltp_l100km", 1),
    "media_consumo_elettrico": ("consumo_elettrico_kwh100km", 1),
    "media_co2_gkm": ("emissioni_co2_gkm", 1),
}
PERFORMANCE_MEANS = (
    "potenza_media_cv",
    "media_0_100_s",
    "media_velocita_max",
    "media_prezzo_eur",
)


def get_source_measures(means: Sequence[str]) -> list[str]:
    """Return the silver measures that the given mean columns are computed from."""
    return [MEANS[name][0] for name in means]


@dataclass(frozen=True)
class GoldTableSpec:
    """Definition of a gold table: silver row counts and rounded ``means``, grouped by the string column ``key``."""

    name: str
    description: str
    key: str
    means: tuple[str, ...]
    order: tuple[str, ...]
    ascending: bool

    @property
    def columns(self) -> tuple[str, ...]:
        """The table's output columns."""
        return (self.key, "n_veicoli", *self.means)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Select this table's columns and apply its sort order. Nulls sort as the smallest value."""
        return df.select(*self.columns).orderBy(*self.order, ascending=self.ascending)


GOLD_BY_FUEL_TYPE = GoldTableSpec(
    "gold_per_alimentazione",
    "Power, acceleration, price, consumption and CO2 per fuel type",
    key="tipo_di_alimentazione",
    means=tuple(name for name in MEANS if name != "media_velocita_max"),
    order=("media_prezzo_eur",),
    ascending=True,
)
GOLD_BY_MAKE = GoldTableSpec(
    "gold_per_marca",
    "Power, acceleration, top speed and price per make",
    key="marca",
    means=PERFORMANCE_MEANS,
    order=("potenza_media_cv", "media_velocita_max"),
    ascending=False,
)
GOLD_BY_POWER_CLASS = GoldTableSpec(
    "gold_per_classe_potenza",
    "Power, acceleration, top speed and price per power class",
    key="classe_potenza",
    means=PERFORMANCE_MEANS,
    order=("potenza_media_cv", "media_velocita_max"),
    ascending=False,
)
GOLD_TABLE_SPECS = (GOLD_BY_FUEL_TYPE, GOLD_BY_MAKE, GOLD_BY_POWER_CLASS)

_ROW_KEY = ("gold_table", "group_value")


class GoldLayer:
    """A warehouse's gold tables, stored as partitions of a single commit so they are always mutually consistent.

    Each published row also stores the totals it was computed from, and the commit metadata tracks how much of
    silver is covered. Refreshes are incremental, so their cost scales with the number of new silver rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table_specs: Sequence[GoldTableSpec] = GOLD_TABLE_SPECS,
    ):
        self.golds = table_specs
        self.keys = list(dict.fromkeys(spec.key for spec in table_specs))
        self.means = [
            name for name in MEANS if any(name in spec.means for spec in table_specs)
        ]
        self.measures = get_source_measures(self.means)
        self.table = SnapshotTable(warehouse.root / "gold", partition_by=["gold_table"])
        self._entries = [
            warehouse.entry(spec.name, spec.description) for spec in table_specs
        ]

    def read(self, spec: GoldTableSpec) -> DataFrame:
        """Read one gold table and sort it, since the stored files don't preserve row order."""
        return spec.arrange(self.table.read().filter(F.col("gold_table") == spec.name))

    def stacked(self) -> DataFrame:
        """Return the union of all tables, keyed by ``gold_table`` and ``group_value``. Means a table lacks are null."""
        return self.table.read().select(*_ROW_KEY, "n_veicoli", *self.means)

    def refresh(self, silver: SilverTable, anew: bool = False) -> None:
        """Bring the gold tables up to date with silver. Idempotent: repeated calls never double-count a row.

        ``anew`` forces a full recompute, which is required after rows have been deleted from silver.
        """
        last_commit = silver.last_write()
        if last_commit is None:
            self.replace(compute_totals(silver.read(), self.keys, self.measures))
            return
        # Stored totals stay valid if silver has only been appended to and the table definitions are unchanged.
        definitions = [[spec.name, *spec.columns, *TOTAL_PARTS] for spec in self.golds]
        fingerprint = [
            silver.folder.path,
            get_last_repair_number(last_commit),
            definitions,
        ]
        metadata = self.table.notes()
        n_covered = (
            metadata["n_covered"]
            if metadata.get("basis") == fingerprint and not anew
            else 0
        )
        totals_dfs = (
            [self.table.read().select(*_ROW_KEY, "n_veicoli", *self.measures)]
            if n_covered
            else []
        )
        if n_covered <= last_commit.number:
            totals_dfs.append(
                self._per_table(
                    compute_totals(
                        silver.read_writes(n_covered, last_commit),
                        self.keys,
                        self.measures,
                    )
                )
            )
        self._store(
            reduce(DataFrame.union, totals_dfs),
            {"basis": fingerprint, "n_covered": last_commit.number + 1},
        )

    def replace(self, totals_df: DataFrame) -> None:
        """Overwrite the gold tables from totals grouped by all of their keys, or at a finer grain."""
        self._store(self._per_table(totals_df), {"basis": None})

    def _per_table(self, totals_df: DataFrame) -> DataFrame:
        """Explode each totals row into one row per gold table, keyed by that table's grouping column."""
        row_keys = F.array(
            *(
                F.struct(F.lit(spec.name), F.col(spec.key).alias("key"))
                for spec in self.golds
            )
        )
        return totals_df.select(
            F.inline(row_keys).alias(*_ROW_KEY), "n_veicoli", *self.measures
        )

    def _store(self, totals_df: DataFrame, metadata: CommitMetadata) -> None:
        output_cols = {key: F.col("group_value") for key in self.keys}
        for name in self.means:
            tables_with_mean = [spec.name for spec in self.golds if name in spec.means]
            output_cols[name] = F.when(
                F.col("gold_table").isin(tables_with_mean), rounded_mean(*MEANS[name])
            )
        commit = self.table.replace(
            merge_totals(totals_df, _ROW_KEY, self.measures).withColumns(output_cols),
            metadata,
        )
        for spec, entry in zip(self.golds, self._entries, strict=True):
            folder = commit.folder / f"gold_table={spec.name}"
            folder.make_folder()
            entry.point_to(
                folder, StructType([commit.schema[column] for column in spec.columns])
            )
