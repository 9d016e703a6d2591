"""Expressions for fuel type, zero-emission flag and power class, aliased to their silver column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HYBRID_MARKER = "Hybrid"
# Fuel types and their SQL conditions, in order of precedence: a plug-in whose engine description
# contains "Hybrid" is a PHEV. Matching on the engine description is case-sensitive.
FUEL_TYPES = {
    "Elettrico": "isnull(consumo_misto_wltp_l100km) AND isnotnull(consumo_elettrico_kwh100km)",
    "PHEV": "isnotnull(autonomia_elettrica_km)",
    "Ibrido": f"contains(motorizzazione, '{HYBRID_MARKER}')",
    "Termico": "true",
}
# Defined in SQL so that the DataFrame code and the fuel analysis query share one definition.
FUEL_TYPE_SQL = (
    "CASE "
    + " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in FUEL_TYPES.items()
    )
    + " END"
)

# Inclusive upper bounds in metric horsepower. Higher or null values fall into the top class.
POWER_LIMITS = {"Lenta": 100, "Media": 200}
TOP_POWER_CLASS = "Veloce"
POWER_CLASSES = (*POWER_LIMITS, TOP_POWER_CLASS)


def fuel_type() -> Column:
    """Return the first fuel type whose condition matches the record; never null."""
    return F.expr(FUEL_TYPE_SQL).alias("tipo_di_alimentazione")


def power_class() -> Column:
    """Return the lowest power class whose upper bound is at least ``potenza_cv``; never null."""
    cases = [
        F.when(F.col("potenza_cv") <= limit, name)
        for name, limit in POWER_LIMITS.items()
    ]
    return F.coalesce(*cases, F.lit(TOP_POWER_CLASS)).alias("classe_potenza")


def is_zero_emission() -> Column:
    """Return whether a record's CO2 value is exactly zero; false if it is null."""
    return F.col("emissioni_co2_gkm").eqNullSafe(0).alias("zero_emissioni")
