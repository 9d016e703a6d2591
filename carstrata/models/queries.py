"""Queries that train each model on a dataset and apply it to that dataset."""

from pyspark.sql import DataFrame, SparkSession

from carstrata.models.co2_fit import fit_co2_lines
from carstrata.models.power_classes import predict_power_classes
from carstrata.models.prices import estimate_prices
from carstrata.models.segments import segment_vehicles
from carstrata.sources.datasets import read_table, read_records_and_specs

__all__ = [
    "co2_consumption_robust_fit",
    "power_class_prediction",
    "price_estimate",
    "vehicle_segments",
]


def co2_consumption_robust_fit(spark: SparkSession, dataset: str) -> DataFrame:
    """Regress CO2 on fuel consumption per fuel type, to validate or impute reported emissions."""
    return fit_co2_lines(read_table(spark, dataset, "feed_records"))


def vehicle_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster vehicles into five market segments by power, top speed and price."""
    return segment_vehicles(read_table(spark, dataset, "vehicle_specs"))


def price_estimate(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate every vehicle's list price, to impute prices missing from the catalogue."""
    return estimate_prices(read_table(spark, dataset, "vehicle_specs"))


def power_class_prediction(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict every reported vehicle's power class, instead of defaulting uncatalogued ones to the top class."""
    return predict_power_classes(*read_records_and_specs(spark, dataset))
