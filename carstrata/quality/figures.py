"""Quality checks for reported measures, which are not validated and feed directly into the gold means."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sum_if, sums
from carstrata.functions.classify import HYBRID_MARKER, fuel_type
from carstrata.functions.dates import utc_month
from carstrata.operators.joins import skewed_join
from carstrata.operators.order_statistics import compute_order_statistics
from carstrata.operators.ordering import forward_fill
from carstrata.operators.rules import filter_valid_rows
from carstrata.schemas import ARRIVAL_ORDER, FEED_MEASURES
from carstrata.storage.scratch import materialize

# Tukey's outer fences: this many interquartile ranges beyond the quartiles, plus a rounding tolerance.
IQR_MULTIPLIER = 3
FENCE_TOLERANCE = 1e-9
# Values vary slightly between reports, so a misplaced decimal point shows up as a ratio within these bounds.
DECIMAL_SHIFT_RATIO_BOUNDS = (8, 12.5)

_DRIFT_BINS = 10
_RECORD_KEY = ("file_path", "line_no", "id")
# There are at most 24 of these groups, so one row per group is safe to broadcast.
_FUEL_AND_MEASURE = ["tipo_di_alimentazione", "measure_name"]
_VEHICLE_AND_MEASURE = ["id", "measure_name"]


def find_outliers(records_df: DataFrame) -> DataFrame:
    """Find values in valid records that fall outside Tukey's outer fences for their fuel type and measure."""
    n, value, q1, q3 = map(F.col, ("n", "value", "q1", "q3"))
    measures_df = _unpivot_measures(records_df, *_RECORD_KEY, fuel_type())
    quartiles_df = compute_order_statistics(
        measures_df, _FUEL_AND_MEASURE, {"q1": F.ceil(n / 4), "q3": F.ceil(3 * n / 4)}
    )
    return (
        measures_df.join(F.broadcast(quartiles_df), _FUEL_AND_MEASURE)
        .filter(
            F.greatest(q1 - value, value - q3)
            > IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
        )
        .select(*_RECORD_KEY, *_FUEL_AND_MEASURE, value.alias("measure_value"), q1, q3)
    )


def forward_fill_measures(records_df: DataFrame) -> DataFrame:
    """Deduplicate valid records and forward-fill each null measure from the vehicle's last reported value.

    ``n_filled`` counts the filled values. Fuel type is derived after filling, so a missing value no longer changes it.
    """
    # The engine description can be long, so shuffle only the marker needed to derive the fuel type.
    engine = F.when(
        F.col("motorizzazione").contains(HYBRID_MARKER), HYBRID_MARKER
    ).alias("motorizzazione")
    valid_df = filter_valid_rows(records_df).select(
        "id", *ARRIVAL_ORDER, *FEED_MEASURES, engine
    )
    filled_cols = {measure: F.col("known")[measure] for measure in FEED_MEASURES}
    n_filled = sum(
        (F.isnull(measure) & value.isNotNull()).cast("int")
        for measure, value in filled_cols.items()
    )
    return (
        forward_fill(valid_df, "id", ARRIVAL_ORDER, FEED_MEASURES)
        .withColumns({"n_filled": n_filled} | filled_cols)
        .select(*_RECORD_KEY, *FEED_MEASURES, "n_filled", fuel_type())
    )


def find_decimal_shifts(records_df: DataFrame) -> DataFrame:
    """Find values that are about 10x or 0.1x their vehicle's ``usual_value``, and propose a correction.

    ``usual_value`` is the lower median of the vehicle's positive values. This catches decimal shifts that look
    normal for the fuel type, without flagging vehicles whose values really are extreme.
    """
    value = F.col("value")
    median = F.col("usual_value")
    measures_df = _unpivot_measures(records_df, *_RECORD_KEY).filter(value > 0)
    candidates_df = materialize(
        skewed_join(
            measures_df,
            materialize(_find_decimal_shift_candidates(records_df)),
            _VEHICLE_AND_MEASURE,
        )
    )
    medians_df = compute_order_statistics(
        candidates_df, _VEHICLE_AND_MEASURE, {"usual_value": F.ceil(F.col("n") / 2)}
    )
    proposed = F.when((value / median).between(*DECIMAL_SHIFT_RATIO_BOUNDS), value / 10)
    proposed = proposed.when(
        (median / value).between(*DECIMAL_SHIFT_RATIO_BOUNDS), value * 10
    )
    return (
        skewed_join(candidates_df, materialize(medians_df), _VEHICLE_AND_MEASURE)
        .select(
            *_RECORD_KEY,
            "measure_name",
            value.alias("measure_value"),
            median,
            proposed.alias("proposed_value"),
        )
        .filter(F.isnotnull("proposed_value"))
    )


def compute_monthly_drift(records_df: DataFrame) -> DataFrame:
    """Compute distribution drift per fuel type, measure and UTC arrival month, using all months as the baseline.

    ``stability_index`` is the population stability index (PSI) over the baseline deciles. Up to 0.1 is normal;
    above 0.25, a sender has probably changed units or started sending placeholder values.
    """
    measures_df = _unpivot_measures(
        records_df, fuel_type(), utc_month("arrived_at").alias("arrival_month")
    )
    counts_df = materialize(
        measures_df.groupBy(*_FUEL_AND_MEASURE, "arrival_month", "value").agg(
            *sums("weight")
        )
    )
    decile_ranks = {
        f"cut_{i}": F.ceil(i * F.col("n") / _DRIFT_BINS) for i in range(1, _DRIFT_BINS)
    }
    bin_no = sum(
        (F.col("value") > F.col(decile_col)).cast("int") for decile_col in decile_ranks
    )
    bin_cols = [f"bin_{i}" for i in range(_DRIFT_BINS)]
    histograms_df = (
        counts_df.join(
            F.broadcast(
                compute_order_statistics(counts_df, _FUEL_AND_MEASURE, decile_ranks)
            ),
            _FUEL_AND_MEASURE,
        )
        .withColumn("bin_no", bin_no)
        .groupBy(*_FUEL_AND_MEASURE, "arrival_month", "n")
        .agg(
            F.sum("weight").alias("n_values"),
            *(
                sum_if(F.col("bin_no") == i, "weight").alias(name)
                for i, name in enumerate(bin_cols)
            ),
        )
    )
    psi = sum(_psi_term(name) for name in bin_cols)
    return histograms_df.select(
        *_FUEL_AND_MEASURE, "arrival_month", "n_values", psi.alias("stability_index")
    )


def _unpivot_measures(records_df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot valid records to one row per non-null measure: ``measure_name``, ``value`` and a ``weight`` of 1."""
    wide_df = filter_valid_rows(records_df).select(*id_cols, *FEED_MEASURES)
    long_df = wide_df.unpivot(
        wide_df.columns[: len(id_cols)], FEED_MEASURES, "measure_name", "value"
    )
    return long_df.filter(F.isnotnull("value")).withColumn("weight", F.lit(1))


def _find_decimal_shift_candidates(records_df: DataFrame) -> DataFrame:
    """Find the few (vehicle, measure) pairs whose positive values vary enough to contain a decimal shift."""
    flagged_measures = []
    for name in FEED_MEASURES:
        positive = F.when(F.col(name) > 0, F.col(name))
        flagged_measures.append(
            F.when(
                F.max(positive) / F.min(positive) >= DECIMAL_SHIFT_RATIO_BOUNDS[0], name
            )
        )
    vehicles_df = (
        filter_valid_rows(records_df)
        .groupBy("id")
        .agg(F.array(*flagged_measures).alias("names"))
    )
    return vehicles_df.select("id", F.explode("names").alias("measure_name")).dropna()


def _psi_term(bin_col: str) -> Column:
    """Return one bin's PSI term. Each month gets a pseudocount of 1, split by baseline share, to avoid zero shares."""
    expected = F.sum(bin_col).over(Window.partitionBy(*_FUEL_AND_MEASURE)) / F.col("n")
    actual = (F.col(bin_col) + expected) / (F.col("n_values") + 1)
    return F.when(
        expected > 0, (actual - expected) * F.ln(actual / expected)
    ).otherwise(0)
