"""Estimate list prices from make, power and top speed.

In log space, a vehicle's price is its make's mean plus a linear combination of the deviations of its power and
top speed from that make's means. The per-make means are joined from a lookup table, so the model scales to any
number of makes; the coefficients are fitted by linear regression.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from carstrata.functions.text import normalize_name
from carstrata.models.holdout import is_train, split_role
from carstrata.operators.joins import build_lookup_table
from carstrata.storage.scratch import materialize

# Pseudo-count that shrinks each make's means towards the global means. Unseen makes get the global means.
_PRIOR_VEHICLES = 1.0
_LOG_COLUMNS = ("log_price", "log_power", "log_speed")
_OUTPUT_COLUMNS = ("id", "split_role", "known_price", "estimated_price")


def estimate_prices(specs: DataFrame) -> DataFrame:
    """Return ``split_role``, ``known_price`` and ``estimated_price`` (null only without training data) for each id."""
    vehicles = materialize(_build_vehicle_features(specs))
    means = [F.zeroifnull(F.avg(c)).alias(c) for c in _LOG_COLUMNS]
    price_bounds = [
        F.min("log_price").alias("lowest"),
        F.max("log_price").alias("highest"),
    ]
    global_stats = vehicles.filter(is_train()).agg(*means, *price_bounds).first()
    if global_stats.lowest is None:
        return vehicles.withColumn(
            "estimated_price", F.lit(None).cast("double")
        ).select(*_OUTPUT_COLUMNS)

    examples = _centre_by_make(vehicles, global_stats)
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        examples.filter(is_train())
    )
    log_estimate = F.col("usual_log_price") + F.col("prediction")
    # Clamp estimates to the training range so that outlier inputs can't produce extreme prices.
    clamped = F.greatest(
        F.lit(global_stats.lowest), F.least(log_estimate, F.lit(global_stats.highest))
    )
    return (
        model.transform(examples)
        .withColumn("estimated_price", F.exp(clamped))
        .select(*_OUTPUT_COLUMNS)
    )


def _build_vehicle_features(specs: DataFrame) -> DataFrame:
    """Aggregate specs to one row per id. Non-positive values have a null logarithm and are treated as missing."""
    price = F.col("prezzo_base_eur")
    return (
        specs.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            normalize_name(F.max("marca")).alias("make"),
            F.ln(F.max("potenza_cv")).alias("log_power"),
            F.ln(F.max("velocita_max_kmh")).alias("log_speed"),
            F.max(F.when(price > 0, price)).alias("known_price"),
        )
        .withColumns(
            {
                "log_price": F.ln("known_price"),
                "split_role": split_role("known_price", "unpriced"),
            }
        )
    )


def _centre_by_make(vehicles: DataFrame, global_stats: Row) -> DataFrame:
    """Add the make's smoothed mean as ``usual_log_price``, and make-centred ``label`` and ``features`` columns."""
    offsets = [
        (F.sum(F.col(c) - global_stats[c]) / (F.count(c) + _PRIOR_VEHICLES)).alias(c)
        for c in _LOG_COLUMNS
    ]
    make_offsets = build_lookup_table(
        vehicles.filter(is_train()), ["make"], F.struct(*offsets).alias("shift")
    )
    make_means = {
        c: global_stats[c] + F.zeroifnull(F.col("shift")[c]) for c in _LOG_COLUMNS
    }
    price, power, speed = (F.col(c) - make_means[c] for c in _LOG_COLUMNS)
    # When one feature is missing, the other acts as a proxy for it and gets a separate coefficient.
    has_both = power.isNotNull() & speed.isNotNull()
    features = [
        F.zeroifnull(F.when(cond, deviation))
        for cond in (has_both, ~has_both)
        for deviation in (power, speed)
    ]
    return vehicles.join(make_offsets, "make", "left").withColumns(
        {
            "usual_log_price": make_means["log_price"],
            "label": price,
            "features": array_to_vector(F.array(*features)),
        }
    )
