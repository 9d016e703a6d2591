"""Minimal pipeline with no validation: ingest the files, check the landed table and report by fuel type."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstrata.functions.classify import FUEL_TYPE_SQL
from carstrata.functions.means import ROUNDED_MEAN_SQL, TOTAL_SQL
from carstrata.operators.ordering import with_global_rank
from carstrata.schemas import FEED_COLUMNS
from carstrata.sources.bronze import read_landed
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming.ingest import FeedIngest

log = logging.getLogger(__name__)

LANDED_TABLE_NAME = "veicoli"

# Means reported by the fuel analysis: output column -> (feed measure, decimal places).
_FUEL_MEANS = {
    "media_co2_gkm": ("emissioni_co2_gkm", 1),
    "media_0_100_s": ("accelerazione_0_100_s", 2),
    "media_autonomia_km": ("autonomia_km", 0),
}


def check_landed(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Return all records of the landed table at ``path``, ordered by id, with ``id_rank`` and ``total_rows``."""
    records_df = read_landed(spark, path, table_format).select(*FEED_COLUMNS)
    n_rows = _count_and_log(records_df, path)
    return with_global_rank(records_df, ["id"], "id_rank", n_rows).withColumn(
        "total_rows", F.lit(n_rows).cast("bigint")
    )


def summarize_landed_makes(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Count a landed table's current rows, malformed lines and distinct vehicles per make, including null."""
    records_df = read_landed(spark, path, table_format)
    is_malformed = (
        F.col("is_broken") if "is_broken" in records_df.columns else F.lit(False)
    )
    return records_df.groupBy("marca").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_malformed).alias("n_broken"),
        F.count_distinct("id").alias("n_vehicles"),
    )


def build_fuel_analysis_sql(table: str) -> str:
    """Build the Spark SQL query that compares CO2, acceleration and range by fuel type for ``table``."""
    total_exprs, mean_exprs = [], []
    for name, (measure, decimals) in _FUEL_MEANS.items():
        total_exprs.append(f"{TOTAL_SQL.format(measure=measure)} AS {measure}")
        mean_exprs.append(
            f"{ROUNDED_MEAN_SQL.format(total=measure, decimals=decimals)} AS {name}"
        )
    return f"""
        WITH totals AS (
            SELECT {FUEL_TYPE_SQL} AS tipo_alimentazione, count(*) AS n_veicoli, {", ".join(total_exprs)}
            FROM {table} GROUP BY ALL
        )
        SELECT tipo_alimentazione, n_veicoli, {", ".join(mean_exprs)} FROM totals ORDER BY media_co2_gkm NULLS FIRST
    """


def run_fuel_analysis(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Run the fuel analysis on the landed table at ``path``, including records that silver would drop."""
    return spark.sql(
        build_fuel_analysis_sql("{landed}"),
        landed=read_landed(spark, path, table_format),
    )


def ingest_and_report(warehouse: Warehouse, feed: str) -> DataFrame:
    """Ingest new JSON files from ``feed``, log the row count and run the fuel analysis on the whole table."""
    ingest = FeedIngest.into(warehouse, LANDED_TABLE_NAME, feed)
    ingest.run()
    _count_and_log(ingest.table.read(), ingest.table.folder.path)
    return run_fuel_analysis(warehouse.spark, ingest.table.folder.path)


def _count_and_log(records_df: DataFrame, path: str) -> int:
    n_rows = records_df.count()
    log.info("%s holds %d records", path, n_rows)
    return n_rows
