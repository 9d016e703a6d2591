"""Queries that build and maintain the medallion tables for a dataset in a scratch warehouse."""

from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carstrata.catalogue.editions import get_latest_edition
from carstrata.functions.classify import fuel_type
from carstrata.operators.totals import compute_silver_totals
from carstrata.plans.gold import (
    GOLD_BY_FUEL_TYPE,
    GOLD_BY_MAKE,
    GOLD_BY_POWER_CLASS,
    GoldTableSpec,
    GoldLayer,
)
from carstrata.plans.landed import check_landed, run_fuel_analysis
from carstrata.plans.medallion import SilverGoldPipeline
from carstrata.plans.repair import repair_silver
from carstrata.plans.withdrawal import withdraw_files
from carstrata.quality.validation import find_files_above_drop_rate
from carstrata.schemas import SPEC_MEASURES
from carstrata.session import run_concurrently
from carstrata.sources.bronze import (
    BRONZE_FEED_TABLE_NAME,
    BronzeSource,
    get_feed_table,
    get_specs_table,
)
from carstrata.sources.datasets import (
    get_landed_path,
    read_table,
    read_records_and_specs,
    stream_records,
)
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming.queries import build_silver

__all__ = [
    "bronze_table_check",
    "gold_by_fuel_type",
    "gold_by_make",
    "gold_by_power_class",
    "medallion_full_refresh",
    "medallion_withdraw_files",
    "raw_fuel_analysis",
    "silver_late_spec_repair",
]


def bronze_table_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the landed records and list them all in id order."""
    return check_landed(spark, get_landed_path(spark, dataset))


def raw_fuel_analysis(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare CO2, acceleration and range by fuel type, before any validation."""
    return run_fuel_analysis(spark, get_landed_path(spark, dataset))


def gold_by_fuel_type(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the gold table by fuel type, sorted by mean price ascending."""
    return _build_gold(spark, dataset, GOLD_BY_FUEL_TYPE, fuel_type())


def gold_by_make(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the gold table by make, sorted by mean power descending."""
    return _build_gold(spark, dataset, GOLD_BY_MAKE)


def gold_by_power_class(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the gold table by power class, sorted by mean power descending."""
    return _build_gold(spark, dataset, GOLD_BY_POWER_CLASS)


def medallion_full_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare the power classes after the initial run, an update with the latest catalogue, and a full refresh."""
    warehouse = Warehouse.scratch(spark)
    records_df = stream_records(spark, dataset)

    def run_stage(
        stage: str, specs_df: DataFrame, full_refresh: bool = False
    ) -> DataFrame:
        SilverGoldPipeline(
            warehouse, records_df, lambda: specs_df, full_refresh=full_refresh
        ).update()
        gold_df = GoldLayer(warehouse).read(GOLD_BY_POWER_CLASS)
        return gold_df.select(F.lit(stage).alias("stage"), "*").drop(
            "media_0_100_s", "media_velocita_max"
        )

    latest_specs_df = get_latest_edition(read_table(spark, dataset, "spec_editions"))
    stage_dfs = [
        run_stage("first_run", read_table(spark, dataset, "vehicle_specs")),
        run_stage("update", latest_specs_df),
        run_stage("full_refresh", latest_specs_df, full_refresh=True),
    ]
    return reduce(DataFrame.union, stage_dfs)


def medallion_withdraw_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Build all layers, withdraw files with more than 20% invalid records, and return the updated gold rows."""
    warehouse, (records_df, specs_df) = Warehouse.scratch(
        spark
    ), read_records_and_specs(spark, dataset)
    bronze = get_feed_table(warehouse, BRONZE_FEED_TABLE_NAME)
    specs_table = get_specs_table(warehouse)
    run_concurrently(
        spark,
        partial(bronze.backfill, records_df),
        partial(specs_table.replace, specs_df),
    )
    pipeline = SilverGoldPipeline(warehouse, BronzeSource(bronze), specs_table.read)
    pipeline.update()
    before_df = pipeline.gold.stacked().select(
        "gold_table", "group_value", F.col("n_veicoli").alias("n_before")
    )
    withdraw_files(warehouse, find_files_above_drop_rate(records_df, Fraction(1, 5)))
    joined_df = before_df.join(
        pipeline.gold.stacked(), ["gold_table", "group_value"], "left"
    ).fillna({"n_veicoli": 0})
    n_withdrawn = (F.col("n_before") - F.col("n_veicoli")).alias("n_withdrawn")
    mean_cols = ("potenza_media_cv", "media_0_100_s", "media_prezzo_eur")
    return joined_df.select(
        "gold_table", "group_value", n_withdrawn, "n_veicoli", *mean_cols
    )


def silver_late_spec_repair(spark: SparkSession, dataset: str) -> DataFrame:
    """Build silver, then backfill missing specifications from the latest catalogue."""
    silver = build_silver(spark, dataset).table
    repair_silver(
        silver, get_latest_edition(read_table(spark, dataset, "spec_editions"))
    )
    return silver.read().select(
        "file_path", "line_no", "id", *SPEC_MEASURES, "classe_potenza", "repaired"
    )


def _build_gold(
    spark: SparkSession, dataset: str, gold: GoldTableSpec, *by: Column
) -> DataFrame:
    """Build one gold table directly from the records and the catalogue, without materializing silver."""
    layer = GoldLayer(Warehouse.scratch(spark), [gold])
    layer.replace(
        compute_silver_totals(
            *read_records_and_specs(spark, dataset), by, layer.measures
        )
    )
    return layer.read(gold)
