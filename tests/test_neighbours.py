"""Tests for nearest-neighbour search against brute force, and for the zero-emission alternatives built on it."""

import math

import numpy as np
import pytest

from carstrata.analytics.alternatives import find_nearest_zero_emission
from carstrata.operators.neighbours import find_nearest_neighbours
from tests.builders import record, make_records_df, collect_sorted, spec, make_specs_df


def test_neighbours_are_exact_across_tiles_with_ties_duplicates_and_distant_queries(
    spark,
):
    rng = np.random.default_rng(0)
    targets = np.vstack([rng.integers(0, 8, (400, 3)), rng.normal(20, 1, (600, 3))])
    queries = np.vstack(
        [
            rng.integers(0, 16, (500, 3)) / 2,
            rng.normal(20, 3, (500, 3)),
            [[900, 0, 0]] * 300,
        ]
    )
    point_dfs = [
        spark.createDataFrame(
            enumerate(points.tolist()), "id long, point array<double>"
        )
        for points in (queries, targets)
    ]
    query_ids, neighbour_ids, distances = zip(
        *collect_sorted(
            find_nearest_neighbours(*point_dfs, tolerance=1e-9, tile_size=50)
        ),
        strict=True,
    )

    pairwise_distances = np.linalg.norm(queries[:, None] - targets, axis=2)
    assert list(query_ids) == list(range(len(queries)))
    assert (
        list(neighbour_ids)
        == (pairwise_distances <= pairwise_distances.min(axis=1, keepdims=True) + 1e-9)
        .argmax(axis=1)
        .tolist()
    )
    assert distances == pytest.approx(pairwise_distances.min(axis=1))


def test_alternative_is_nearest_by_log_ratio_with_ties_broken_by_lowest_id(spark):
    prices = {1: 20_000, 2: 40_000, 3: 10_000, 4: 11_000, 5: 0, 6: 20_000}
    specs_df = make_specs_df(
        spark, [spec(vehicle_id, price=price) for vehicle_id, price in prices.items()]
    )
    co2_by_vehicle = {
        1: [120],
        2: [0, 0, 90],
        3: [0, None],
        4: [0, 90],
        5: [90],
        6: [None],
    }
    records = [
        record(vehicle_id, emissioni_co2_gkm=co2)
        for vehicle_id, co2_values in co2_by_vehicle.items()
        for co2 in co2_values
    ]
    assert collect_sorted(
        find_nearest_zero_emission(make_records_df(spark, records), specs_df)
    ) == [
        (1, 2, pytest.approx(math.log(2)), 20_000),
        (4, 3, pytest.approx(math.log(1.1)), -1000),
    ]
    assert collect_sorted(
        find_nearest_zero_emission(make_records_df(spark, records[:1]), specs_df)
    ) == [(1, None, None, None)]
