"""Nearest-neighbour search for zero-emission alternatives to CO2-emitting vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.classify import is_zero_emission
from carstrata.operators.enrich import deduplicate_specs
from carstrata.operators.joins import skewed_left_join
from carstrata.operators.neighbours import find_nearest_neighbours
from carstrata.operators.rules import filter_valid_rows
from carstrata.schemas import SPEC_MEASURES
from carstrata.storage.scratch import materialize

# Treat distances within this tolerance as ties to allow for floating-point error in the logarithms.
_TIE_TOLERANCE = 1e-9


def find_nearest_zero_emission(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Find the nearest zero-emission vehicle by power, top speed and price for each emitting id; nulls if none exists.

    Uses the maximum of each measure per id, log-transformed so that only ratios matter. An id is zero-emission if most
    of its non-null CO2 values are zero. Ids without a CO2 value, or without three positive measures, are excluded.
    """
    is_zero = (2 * F.count_if(is_zero_emission()) > F.count("*")).alias("is_zero")
    emission_flags = (
        filter_valid_rows(records)
        .filter(F.isnotnull("emissioni_co2_gkm"))
        .groupBy("id")
        .agg(is_zero)
    )
    valid_specs = deduplicate_specs(specs, ["id"]).filter(
        " AND ".join(f"{name} > 0" for name in SPEC_MEASURES)
    )
    point = F.array(*map(F.ln, SPEC_MEASURES)).alias("point")
    price = F.col("prezzo_base_eur")
    vehicles = materialize(
        valid_specs.select("id", point, price).join(emission_flags, "id")
    )
    emitting = vehicles.filter(~F.col("is_zero"))
    zero_emission = vehicles.filter("is_zero")

    nearest = find_nearest_neighbours(
        emitting.select("id", "point"), zero_emission, _TIE_TOLERANCE
    )
    pairs = materialize(emitting.select("id", price).join(nearest, "id", "left"))
    # The join key can be skewed: one vehicle may be the nearest neighbour of a large share of the others.
    with_prices = skewed_left_join(
        pairs,
        zero_emission.select("id", price).toDF("neighbour", "its_price"),
        ["neighbour"],
        "found",
    )
    result = with_prices.select(
        "id", "neighbour", "distance", F.col("its_price") - price
    )
    return result.toDF("id", "alternative_id", "log_distance", "price_gap_eur")
