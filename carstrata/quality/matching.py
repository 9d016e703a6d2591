"""Checks on how well the feed matches the catalogue, and how their join affects row counts.

At least one side is reduced to one row per join key before joining, so duplicate keys never cause a many-to-many join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sum_if, sums
from carstrata.functions.classify import fuel_type, power_class, is_zero_emission
from carstrata.functions.means import value_count
from carstrata.functions.text import normalize_name
from carstrata.operators.enrich import deduplicate_specs
from carstrata.operators.joins import build_lookup_table
from carstrata.operators.rules import filter_valid_rows, passes_all_rules
from carstrata.operators.totals import compute_silver_totals
from carstrata.schemas import SPEC_COLUMNS, SPEC_MEASURES, VEHICLE_KEY

_JOIN_KEY = list(VEHICLE_KEY)


def recover_missing_keys(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Return records with a null id or make, filling in the value where the catalogue has a unique candidate."""
    missing_make = records.filter(F.isnull("marca"))
    missing_id = records.filter(F.isnull("id") & F.isnotnull("marca"))
    return _fill_missing_key(missing_make, specs, "marca", ["id"]).union(
        _fill_missing_key(missing_id, specs, "id", ["marca", "modello"])
    )


def _fill_missing_key(
    records: DataFrame, specs: DataFrame, missing_col: str, lookup_cols: list[str]
) -> DataFrame:
    candidates = build_lookup_table(
        specs.dropna(subset=[missing_col, *lookup_cols]),
        lookup_cols,
        F.min(missing_col).alias("candidate"),
        (F.min(missing_col) == F.max(missing_col)).alias("is_only"),
    )
    is_unique = F.col("is_only")
    outcome = (
        F.when(is_unique, "recovered")
        .when(~is_unique, "ambiguous")
        .otherwise("no_candidate")
    )
    return (
        records.join(candidates, lookup_cols, "left")
        .withColumn(missing_col, F.when(is_unique, F.col("candidate")))
        .select("file_path", "line_no", *_JOIN_KEY, outcome.alias("outcome"))
    )


def summarize_match_outcomes(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Count valid records and vehicles by make and catalogue match outcome: matched, or the reason for the mismatch."""
    normalized_cols = {
        "loose_marca": normalize_name("marca"),
        "loose_modello": normalize_name("modello"),
    }
    feed_counts = (
        filter_valid_rows(records)
        .groupBy(*_JOIN_KEY)
        .agg(F.count("*").alias("n_records"))
        .withColumns(normalized_cols)
    )
    normalized_specs = specs.withColumns(normalized_cols)
    for match_col, join_key in {
        "by_key": _JOIN_KEY,
        "by_id": ["id"],
        "by_loose_key": ["id", *normalized_cols],
    }.items():
        feed_counts = feed_counts.join(
            build_lookup_table(
                normalized_specs, join_key, F.count("*").alias(match_col)
            ),
            join_key,
            "left",
        )
    outcome = (
        F.when(F.isnotnull("by_key"), "matched")
        .when(F.isnull("by_id"), "unknown_id")
        .when(F.isnull("modello"), "no_model")
        .when(F.isnotnull("by_loose_key"), "spelling")
        .otherwise("other_name")
    )
    grouped = feed_counts.groupBy("marca", outcome.alias("outcome"))
    return grouped.agg(*sums("n_records"), F.count_distinct("id").alias("n_vehicles"))


def find_duplicate_spec_keys(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Return duplicate catalogue join keys, with the number of extra silver rows each one causes."""
    variants = (
        specs.dropna(subset=_JOIN_KEY).groupBy(*_JOIN_KEY, *SPEC_MEASURES).count()
    )
    spec_counts = variants.groupBy(*_JOIN_KEY).agg(
        F.sum("count").alias("n_spec_rows"), F.count("*").alias("n_variants")
    )
    return (
        spec_counts.filter(F.col("n_spec_rows") > 1)
        .join(
            records.groupBy(*_JOIN_KEY).agg(F.count("*").alias("n_feed_rows")),
            _JOIN_KEY,
            "left",
        )
        .fillna({"n_feed_rows": 0})
        .withColumn("n_extra_rows", F.col("n_feed_rows") * (F.col("n_spec_rows") - 1))
    )


def find_unmatched_specs(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Return catalogue rows that match no record, with the number of records that match on id alone."""
    feed_keys = build_lookup_table(
        records.dropna(subset=_JOIN_KEY), _JOIN_KEY, F.count("*").alias("n_same_key")
    )
    feed_ids = build_lookup_table(records, ["id"], F.count("*").alias("n_same_id"))
    return (
        specs.join(feed_keys, _JOIN_KEY, "left_anti")
        .join(feed_ids, "id", "left")
        .select(*SPEC_COLUMNS, F.zeroifnull("n_same_id").alias("n_records_same_id"))
    )


def reconcile_row_counts(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Reconcile landed and silver row counts per fuel type: subtract dropped records and add join fan-out."""
    feed_totals = records.groupBy(*_JOIN_KEY, fuel_type()).agg(
        F.count("*").alias("n"),
        F.count("emissioni_co2_gkm").alias("n_with_co2"),
        F.sum("emissioni_co2_gkm").alias("co2"),
    )
    spec_counts = specs.groupBy(*_JOIN_KEY).agg(F.count("*").alias("n_specs"))
    is_valid = passes_all_rules()
    fanout = F.when(is_valid, F.coalesce("n_specs", F.lit(1))).otherwise(0)
    return (
        feed_totals.join(spec_counts, _JOIN_KEY, "left")
        .groupBy("tipo_di_alimentazione")
        .agg(
            F.sum("n").alias("n_raw"),
            sum_if(~is_valid, "n").alias("n_dropped"),
            sum_if(is_valid & F.isnull("n_specs"), "n").alias("n_unmatched"),
            (F.sum(F.col("n") * fanout) - sum_if(is_valid, "n")).alias("n_added"),
            F.sum(F.col("n") * fanout).alias("n_silver"),
            F.try_divide(F.sum("co2"), F.sum("n_with_co2")).alias("raw_mean_co2"),
            F.try_divide(
                F.sum(F.col("co2") * fanout), F.sum(F.col("n_with_co2") * fanout)
            ).alias("silver_mean_co2"),
        )
    )


def count_class_transitions(
    records: DataFrame, old_specs: DataFrame, new_specs: DataFrame
) -> DataFrame:
    """Count valid records and vehicles for each power class transition between the old and new catalogues.

    Duplicate keys use their highest power. Keys missing from a catalogue are classified as 'unlisted'.
    """
    feed_counts = (
        filter_valid_rows(records)
        .groupBy(*_JOIN_KEY)
        .agg(F.count("*").alias("n_records"))
    )
    catalogues = {"old_class": old_specs, "new_class": new_specs}
    for class_col, specs in catalogues.items():
        feed_counts = feed_counts.join(
            deduplicate_specs(specs, _JOIN_KEY).select(
                *_JOIN_KEY, power_class().alias(class_col)
            ),
            _JOIN_KEY,
            "left",
        )
    transitions = feed_counts.fillna("unlisted", list(catalogues)).groupBy(*catalogues)
    return transitions.agg(
        *sums("n_records"), F.count_distinct("id").alias("n_vehicles")
    )


def count_class_conflicts(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Count, per make, silver rows and vehicles whose classes contradict their other values or derive from a null."""
    is_electric = fuel_type() == "Elettrico"
    fuel_conflicts = {
        "electric_with_co2": is_electric & (F.col("emissioni_co2_gkm") > 0),
        "zero_co2_not_electric": ~is_electric & is_zero_emission(),
        "hybrid_missed": (fuel_type() == "Termico")
        & F.col("motorizzazione").rlike("(?i)hybrid"),
    }
    affected_counts = {
        conflict: F.when(F.col(conflict), F.col("n_veicoli"))
        for conflict in fuel_conflicts
    }
    affected_counts["fast_without_power"] = F.col("n_veicoli") - value_count(
        "potenza_cv"
    )
    return (
        compute_silver_totals(
            records.withColumns(fuel_conflicts),
            specs,
            list(fuel_conflicts),
            ["potenza_cv"],
        )
        .withColumns(affected_counts)
        .unpivot(["marca", "id"], list(affected_counts), "conflict_kind", "n_rows")
        .filter(F.col("n_rows") > 0)
        .groupBy("marca", "conflict_kind")
        .agg(*sums("n_rows"), F.count_distinct("id").alias("n_vehicles"))
    )
