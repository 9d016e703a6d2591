"""Column names and types for the feed and the catalogue."""

from collections.abc import Mapping

# The composite join key between feed records and specifications.
VEHICLE_KEY_TYPES = {"id": "bigint", "marca": "string", "modello": "string"}
VEHICLE_KEY = tuple(VEHICLE_KEY_TYPES)

# Numeric measures reported by senders.
FEED_MEASURES = (
    "consumo_misto_wltp_l100km",
    "consumo_elettrico_kwh100km",
    "autonomia_elettrica_km",
    "emissioni_co2_gkm",
    "accelerazione_0_100_s",
    "autonomia_km",
)
FEED_TYPES = (
    VEHICLE_KEY_TYPES
    | {"motorizzazione": "string"}
    | dict.fromkeys(FEED_MEASURES, "double")
)
FEED_COLUMNS = tuple(FEED_TYPES)

# A report is the sender's payload. A landed record is a report plus its arrival time, file path and line number.
REPORT_TYPES = FEED_TYPES | {"sent_at": "timestamp"}
ARRIVAL_TYPES = {"arrived_at": "timestamp", "file_path": "string", "line_no": "bigint"}
ARRIVAL_ORDER = tuple(ARRIVAL_TYPES)
RECORD_TYPES = REPORT_TYPES | ARRIVAL_TYPES

# Numeric measures provided by the catalogue.
SPEC_MEASURES = ("potenza_cv", "velocita_max_kmh", "prezzo_base_eur")
SPEC_TYPES = VEHICLE_KEY_TYPES | dict.fromkeys(SPEC_MEASURES, "double")
SPEC_COLUMNS = tuple(SPEC_TYPES)
EDITION_TYPES = {"published_at": "timestamp"} | SPEC_TYPES

# Columns derived in the silver layer.
DERIVED_TYPES = {
    "tipo_di_alimentazione": "string",
    "zero_emissioni": "boolean",
    "classe_potenza": "string",
    "ingested_at": "timestamp",
}
# Whether a silver row matched the catalogue, whether the match needed a repair, and which edition if there are several.
MATCH_TYPES = {"has_specs": "boolean", "repaired": "boolean", "edition_at": "timestamp"}
SILVER_TYPES = RECORD_TYPES | SPEC_TYPES | DERIVED_TYPES | MATCH_TYPES
# Silver's partition columns, which are not exposed to readers of the table.
SILVER_PARTITION_COLUMNS = ("write_no", "matched")


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}"
        for name, data_type in column_types.items()
    )
