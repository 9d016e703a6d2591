"""Cluster vehicles into market segments by power, top speed and price, as an alternative to the fixed power classes.

Uses k-means (Lloyd's algorithm), initialised from equal-frequency price bands instead of random centroids.
The result is therefore deterministic and never worse than the initial bands.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from carstrata.operators.enrich import deduplicate_specs
from carstrata.operators.ordering import with_global_rank
from carstrata.schemas import SPEC_MEASURES
from carstrata.storage.scratch import materialize

# K-means has converged when at most this fraction of vehicles would be reassigned to another segment.
MAX_REASSIGNED_FRACTION = 0.02

# Standardised logarithms of the three measures, in the same order as SPEC_MEASURES.
_FEATURE_COLUMNS = ("power", "speed", "price")
# Floating-point tolerance for squared distances: the mean of identical points may differ from them by this much.
_EPSILON = 1e-20

Centroid = tuple[float, ...]


def segment_vehicles(specs: DataFrame, n_segments: int = 5) -> DataFrame:
    """Add ``segment_no`` (numbered by ascending price) and ``centre_distance`` to each id with three positive measures."""
    vehicles = materialize(
        deduplicate_specs(specs, ["id"]).dropna().filter(F.least(*SPEC_MEASURES) > 0)
    )
    points, n_points = _standardise_features(vehicles)
    if not n_points:
        return vehicles.withColumns(
            {"segment_no": F.lit(1), "centre_distance": F.lit(0.0)}
        )
    seeds, centroids = _run_kmeans(
        points,
        _init_centroids_by_price_band(points, n_points, n_segments),
        n_points,
        n_segments,
    )
    centroids_by_price = sorted(centroids, key=lambda centroid: centroid[::-1])
    segment_numbers = F.lit(
        [centroids_by_price.index(centroid) + 1 for centroid in centroids]
    )
    return points.withColumn("seed", _nearest_centroid_index(seeds)).select(
        *vehicles.columns,
        segment_numbers[F.col("seed")].alias("segment_no"),
        F.sqrt(_squared_distances(centroids)[F.col("seed")]).alias("centre_distance"),
    )


def _standardise_features(vehicles: DataFrame) -> tuple[DataFrame, int]:
    """Return the vehicles with standardised log features added, and the row count."""
    log_cols = [F.ln(name) for name in SPEC_MEASURES]
    n_points, *stats = vehicles.agg(
        F.count("*"), *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    features = {
        feature: (col - mean) / stddev if stddev else F.lit(0.0)
        for feature, col, (mean, stddev) in zip(
            _FEATURE_COLUMNS, log_cols, stats, strict=True
        )
    }
    return vehicles.withColumns(features), n_points


def _init_centroids_by_price_band(
    points: DataFrame, n_points: int, n_bands: int
) -> list[Centroid]:
    band_size, remainder = divmod(n_points, n_bands)
    band = sum(
        (F.col("rank") > band_size * i + min(i, remainder)).cast("int")
        for i in range(n_bands)
    )
    ranked = with_global_rank(points, ["prezzo_base_eur", "id"], n_rows=n_points)
    return sorted({tuple(row.centre) for row in _aggregate_segments(ranked, band)})


def _run_kmeans(
    points: DataFrame, seeds: list[Centroid], n_points: int, n_segments: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Iterate until convergence and return the seeds used to assign points and the resulting segments' centroids."""
    prev_seeds = None
    while True:
        nearest_idx = _nearest_centroid_index(seeds)
        is_reassigned = (
            _nearest_centroid_index(prev_seeds) != nearest_idx
            if prev_seeds
            else F.lit(False)
        )
        segments = _aggregate_segments(
            points, nearest_idx, F.count_if(is_reassigned).alias("n_moved")
        )
        if (
            prev_seeds
            and sum(segment.n_moved for segment in segments)
            <= MAX_REASSIGNED_FRACTION * n_points
        ):
            return prev_seeds, seeds
        centroids = [tuple(segment.centre) for segment in segments]
        extra_seed = (
            _find_farthest_point(points, centroids)
            if len(centroids) < n_segments
            else None
        )
        prev_seeds = (
            None if extra_seed else [seeds[segment.number] for segment in segments]
        )
        seeds = [*centroids, extra_seed] if extra_seed else centroids


def _aggregate_segments(
    points: DataFrame, segment_id: Column, *aggregates: Column
) -> list[Row]:
    """Collect each segment's centroid and any extra aggregates, sorted by segment id."""
    centroid = F.array(*map(F.avg, _FEATURE_COLUMNS))
    return sorted(
        points.groupBy(segment_id.alias("number"))
        .agg(centroid.alias("centre"), *aggregates)
        .collect()
    )


def _find_farthest_point(
    points: DataFrame, centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid to seed a missing segment, or None if all are centroids."""
    sq_distance, *point = points.agg(
        F.max(F.array(F.array_min(_squared_distances(centroids)), *_FEATURE_COLUMNS))
    ).first()[0]
    return tuple(point) if sq_distance > _EPSILON else None


def _nearest_centroid_index(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)) - 1


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    # This is rebuilt on every iteration, and parsing a SQL string is much faster than chaining Column operators.
    terms = (
        [
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_FEATURE_COLUMNS, centroid, strict=True)
        ]
        for centroid in centroids
    )
    return F.array(*(F.expr(" + ".join(squares)) for squares in terms))
