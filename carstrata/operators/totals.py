"""Additive aggregates of silver rows: the row count, ``n_veicoli``, and a total for computing each measure's mean.

Because totals are additive, they can be rolled up to a coarser grain and merged incrementally with new batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sums
from carstrata.functions.classify import TOP_POWER_CLASS, power_class
from carstrata.functions.means import merged, scale_total, total_of
from carstrata.operators.rules import filter_valid_rows
from carstrata.schemas import SPEC_MEASURES, VEHICLE_KEY


def compute_totals(
    df: DataFrame, group_cols: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Compute the row count and measure totals for each group."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n_veicoli"), *map(total_of, measures)
    )


def merge_totals(
    totals: DataFrame, group_cols: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Roll up existing totals by ``group_cols``."""
    return totals.groupBy(*group_cols).agg(*sums("n_veicoli"), *map(merged, measures))


def with_spec_totals(
    df: DataFrame, specs: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Join catalogue totals on the vehicle key, repeating each row for every ``classe_potenza`` it would have in silver.

    ``n_copies`` is the number of silver rows that one record produces in that class, and the measures are totals over
    those rows. This limits the join fan-out to three, however many duplicates of a key the catalogue has.
    """
    spec_totals = compute_totals(
        specs, [*VEHICLE_KEY, power_class()], measures
    ).withColumnRenamed("n_veicoli", "n_copies")
    return df.join(spec_totals, list(VEHICLE_KEY), "left").fillna(
        {"classe_potenza": TOP_POWER_CLASS, "n_copies": 1}
    )


def compute_silver_totals(
    records: DataFrame,
    specs: DataFrame,
    group_cols: Sequence[Column | str] = (),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Compute the silver table's totals without building its rows.

    Returns one row per vehicle key, ``group_cols`` (columns of ``records``) and ``classe_potenza``. Each side is
    pre-aggregated before the join and then weighted by the other side's row count, so a key with a million
    duplicates on either or both sides costs the join only one row.
    """
    spec_measures = [measure for measure in measures if measure in SPEC_MEASURES]
    feed_measures = [measure for measure in measures if measure not in SPEC_MEASURES]
    feed_totals = compute_totals(
        filter_valid_rows(records), [*VEHICLE_KEY, *group_cols], feed_measures
    ).withColumnRenamed("n_veicoli", "n_records")
    return with_spec_totals(feed_totals, specs, spec_measures).withColumns(
        {"n_veicoli": F.col("n_records") * F.col("n_copies")}
        | {measure: scale_total(measure, "n_copies") for measure in feed_measures}
        | {measure: scale_total(measure, "n_records") for measure in spec_measures}
    )
