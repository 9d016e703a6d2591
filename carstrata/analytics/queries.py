"""Market analytics queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from carstrata.analytics import market
from carstrata.analytics.alternatives import find_nearest_zero_emission
from carstrata.analytics.families import assign_families
from carstrata.analytics.ranges import get_top_vehicles_by_range
from carstrata.sources.datasets import read_table, read_records_and_specs

__all__ = [
    "fuel_mix_by_make",
    "gold_by_make_cleaned",
    "gold_by_make_per_vehicle",
    "gold_cube",
    "make_co2_monthly_trend",
    "model_families",
    "top_range_vehicles",
    "zero_emission_alternatives",
]


def gold_cube(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the gold measures for every combination of fuel type, make and power class, with all subtotals."""
    return market.cube(*read_records_and_specs(spark, dataset))


def gold_by_make_per_vehicle(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare makes, weighting each vehicle equally."""
    return market.makes_by_vehicle(*read_records_and_specs(spark, dataset))


def gold_by_make_cleaned(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare makes after deduplicating reports and catalogue keys and merging spelling variants."""
    return market.makes_cleaned(*read_records_and_specs(spark, dataset))


def fuel_mix_by_make(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each make's fuel type breakdown and share of zero-emission rows."""
    return market.fuel_mix(*read_records_and_specs(spark, dataset))


def make_co2_monthly_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute monthly mean CO2 for each make."""
    return market.compute_monthly_co2(read_table(spark, dataset, "feed_records"))


def top_range_vehicles(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank the ten vehicles with the longest range in each fuel type and power class."""
    return get_top_vehicles_by_range(*read_records_and_specs(spark, dataset))


def zero_emission_alternatives(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the nearest zero-emission alternative to each CO2-emitting vehicle, with the price difference."""
    return find_nearest_zero_emission(*read_records_and_specs(spark, dataset))


def model_families(spark: SparkSession, dataset: str) -> DataFrame:
    """Group vehicle ids into model families, linking renamed models."""
    return assign_families(*read_records_and_specs(spark, dataset))
