"""Exact aggregations by make, fuel type and power class."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sum_if, sums
from carstrata.functions.classify import FUEL_TYPES, fuel_type, is_zero_emission
from carstrata.functions.dates import utc_month
from carstrata.functions.means import mean, merged, rounded_mean
from carstrata.operators.enrich import deduplicate_specs
from carstrata.operators.rules import filter_valid_rows
from carstrata.operators.totals import merge_totals, compute_silver_totals
from carstrata.plans.gold import (
    GOLD_BY_MAKE,
    GOLD_TABLE_SPECS,
    MEANS,
    PERFORMANCE_MEANS,
    get_source_measures,
)
from carstrata.quality.delivery import get_latest_report_versions
from carstrata.quality.records import find_spelling_variants
from carstrata.schemas import VEHICLE_KEY

_GOLD_KEYS = [table_spec.key for table_spec in GOLD_TABLE_SPECS]
_MEASURES = get_source_measures(PERFORMANCE_MEANS)


def cube(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute silver row counts and unrounded means for every combination of gold keys; a null key marks a subtotal."""
    # The cube expands each input row into eight, so pre-aggregate silver to the finest grain first.
    base_totals = merge_totals(
        compute_silver_totals(records, specs, [fuel_type()], _MEASURES),
        _GOLD_KEYS,
        _MEASURES,
    )
    cube_totals = base_totals.cube(*_GOLD_KEYS).agg(
        *sums("n_veicoli"), *map(merged, _MEASURES)
    )
    return cube_totals.select(*_GOLD_KEYS, "n_veicoli", *_unrounded_means())


def makes_by_vehicle(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Average the per-vehicle means by make, weighting vehicles equally regardless of their report counts."""
    vehicle_totals = merge_totals(
        compute_silver_totals(records, specs, measures=_MEASURES),
        ["marca", "id"],
        _MEASURES,
    )
    return (
        vehicle_totals.select("marca", "n_veicoli", *_unrounded_means())
        .groupBy("marca")
        .agg(
            F.count("*").alias("n_vehicles"),
            F.sum("n_veicoli").alias("n_rows"),
            *(F.avg(name).alias(name) for name in PERFORMANCE_MEANS),
        )
    )


def makes_cleaned(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute the gold table by make after deduplicating the feed and the catalogue.

    Keeps the latest version of each report and the maximum of each measure per catalogue key.
    Spelling variants of a make are grouped under the most frequent spelling.
    """
    totals = compute_silver_totals(
        get_latest_report_versions(records),
        deduplicate_specs(specs, VEHICLE_KEY),
        measures=_MEASURES,
    )
    variant_totals = merge_totals(totals, ["marca"], _MEASURES).join(
        find_spelling_variants(records), "marca"
    )
    make_totals = merge_totals(
        variant_totals, [F.col("main_marca").alias("marca")], _MEASURES
    )
    return GOLD_BY_MAKE.arrange(
        make_totals.withColumns(
            {name: rounded_mean(*MEANS[name]) for name in PERFORMANCE_MEANS}
        )
    )


def fuel_mix(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Pivot each make's silver row counts by fuel type and add its share of zero-emission rows."""
    fuel = F.col("tipo_di_alimentazione")
    return (
        compute_silver_totals(records, specs, [fuel_type(), is_zero_emission()])
        .groupBy("marca")
        .agg(
            *sums("n_veicoli"),
            *(
                sum_if(fuel == name, "n_veicoli").alias(f"n_{name.lower()}")
                for name in FUEL_TYPES
            ),
            sum_if(F.col("zero_emissioni"), "n_veicoli").alias("n_zero_emissioni"),
        )
        .withColumn("zero_share", F.col("n_zero_emissioni") / F.col("n_veicoli"))
    )


def compute_monthly_co2(records: DataFrame) -> DataFrame:
    """Compute mean CO2 by make and UTC arrival month, with the previous month's mean and the running mean."""
    make_window = Window.partitionBy("marca").orderBy("arrival_month")
    is_consecutive_month = F.lag("arrival_month").over(make_window) == F.add_months(
        "arrival_month", -1
    )
    return (
        filter_valid_rows(records)
        .groupBy("marca", utc_month("arrived_at").alias("arrival_month"))
        .agg(
            F.count("*").alias("n_records"),
            F.avg("emissioni_co2_gkm").alias("mean_co2"),
            F.count("emissioni_co2_gkm").alias("n_with_co2"),
            F.sum("emissioni_co2_gkm").alias("total_co2"),
        )
        .withColumn(
            "previous_mean_co2",
            F.when(is_consecutive_month, F.lag("mean_co2").over(make_window)),
        )
        .withColumn(
            "running_mean_co2",
            F.try_divide(
                F.sum("total_co2").over(make_window),
                F.sum("n_with_co2").over(make_window),
            ),
        )
        .drop("n_with_co2", "total_co2")
    )


def _unrounded_means() -> list[Column]:
    return [
        mean(measure).alias(name)
        for name, measure in zip(PERFORMANCE_MEANS, _MEASURES, strict=True)
    ]
