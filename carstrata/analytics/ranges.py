"""Vehicle rankings by driving range."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carstrata.functions.classify import fuel_type
from carstrata.operators.joins import skewed_join
from carstrata.operators.order_statistics import compute_order_statistics
from carstrata.operators.rules import filter_valid_rows
from carstrata.operators.totals import with_spec_totals
from carstrata.schemas import VEHICLE_KEY
from carstrata.storage.scratch import materialize

_CLASS_COLUMNS = ["tipo_di_alimentazione", "classe_potenza"]
_RANKING_KEY = [*_CLASS_COLUMNS, "id"]
_SOURCE_COLUMNS = [*VEHICLE_KEY, "tipo_di_alimentazione"]


def get_top_vehicles_by_range(
    records: DataFrame, specs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` ids by range in each fuel type and power class.

    A vehicle's range is the exact median over its silver rows, which makes the ranking robust to outliers like typos.
    Exact medians are expensive, so they are computed only for the few candidates that could rank in the top N.
    """
    ranges = (
        filter_valid_rows(records)
        .select(*VEHICLE_KEY, fuel_type(), F.col("autonomia_km").alias("value"))
        .filter(F.isnotnull("value"))
    )
    candidate_reports = skewed_join(
        ranges.select(_source_key(), "value"),
        materialize(_find_top_candidates(ranges, specs, top_n)),
        ["source"],
    )
    n = F.col("n")
    middle_values = compute_order_statistics(
        candidate_reports,
        _RANKING_KEY,
        {"low": F.floor((n + 1) / 2), "high": F.floor(n / 2) + 1},
    )
    medians = middle_values.withColumn(
        "median_range_km", F.col("low") / 2 + F.col("high") / 2
    )
    top_vehicles = _get_top_n_per_class(medians, "median_range_km", top_n)
    return top_vehicles.select(
        *_CLASS_COLUMNS, "range_rank", "id", "median_range_km", n.alias("n_rows")
    )


def _find_top_candidates(ranges: DataFrame, specs: DataFrame, top_n: int) -> DataFrame:
    """Return each ``source`` join key and its ``weight`` for the ids that could rank in a class's top N.

    A median is bounded by the minimum and maximum reported range, so an id is pruned if ``top_n`` other ids
    have a minimum greater than its maximum.
    """
    bound_aggs = [
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
    ]
    source_bounds = ranges.groupBy(*_SOURCE_COLUMNS).agg(
        F.min("value").alias("shortest"), F.max("value").alias("longest")
    )
    sources = materialize(with_spec_totals(source_bounds, specs))
    vehicle_bounds = sources.groupBy(*_RANKING_KEY).agg(*bound_aggs)
    thresholds = (
        _get_top_n_per_class(vehicle_bounds, "shortest", top_n)
        .groupBy(*_CLASS_COLUMNS)
        .agg(F.min("shortest").alias("bar"))
    )
    # Safe to broadcast: one threshold per fuel type and power class, so at most twelve rows.
    candidates = vehicle_bounds.join(F.broadcast(thresholds), _CLASS_COLUMNS).filter(
        F.col("longest") >= F.col("bar")
    )
    candidate_sources = sources.join(candidates, _RANKING_KEY, "left_semi")
    return candidate_sources.select(
        _source_key(), *_RANKING_KEY, F.col("n_copies").alias("weight")
    )


def _source_key() -> Column:
    """Build the join key that determines a report's classes. Using a struct makes null model names compare equal."""
    return F.struct(*_SOURCE_COLUMNS).alias("source")


def _get_top_n_per_class(vehicles: DataFrame, order_by: str, top_n: int) -> DataFrame:
    # Spark applies the top-N limit within each task before the shuffle, so this scales to classes of any size.
    rank = F.row_number().over(
        Window.partitionBy(*_CLASS_COLUMNS).orderBy(F.desc(order_by), "id")
    )
    return vehicles.withColumn("range_rank", rank).filter(F.col("range_rank") <= top_n)
