"""Tests for the models against brute-force baselines and held-out vehicles."""

import random
from itertools import combinations

import numpy as np
import pytest

from carstrata.crosscheck import with_views
from carstrata.models import queries
from carstrata.models.co2_fit import fit_co2_lines
from carstrata.models.power_classes import predict_power_classes
from carstrata.models.prices import estimate_prices
from carstrata.models.segments import segment_vehicles
from carstrata.schemas import SPEC_MEASURES
from carstrata.sources.datasets import read_table, read_records_and_specs
from tests.builders import (
    HYBRID,
    PETROL,
    PLUG_IN,
    record,
    make_records_df,
    collect_sorted,
    spec,
    make_specs_df,
)
from tests.compare import run_sql


def assert_near_optimal_fit(fit, x, y, slopes):
    """Assert that the fit's mean absolute error (MAE) is within 1% of the best over the candidate slopes.

    For a given slope the optimal intercept is the median residual, so only slopes need to be searched.
    """
    min_mae = min(
        np.abs(y - slope * x - np.median(y - slope * x)).mean() for slope in slopes
    )
    assert fit.n_records == len(x)
    assert fit.mean_abs_error == pytest.approx(
        np.abs(y - fit.intercept - fit.slope * x).mean(), abs=1e-9
    )
    assert fit.mean_abs_error <= 1.01 * min_mae + 1e-6


def make_co2_records(spark, points_by_engine):
    return make_records_df(
        spark,
        [
            record(
                1, **engine | {"consumo_misto_wltp_l100km": x, "emissioni_co2_gkm": y}
            )
            for engine, points in points_by_engine
            for x, y in points
        ],
    )


def test_co2_fit_error_is_close_to_brute_force_optimum(spark):
    rng = random.Random(7)
    noisy_points = [
        (x, 23 * x + rng.gauss(0, 4))
        for x in (round(rng.uniform(3, 9), 1) for _ in range(40))
    ]
    points_by_fuel = {
        "Termico": [
            *noisy_points,
            *noisy_points[:5],
            (99.9, 120.0),
            (5.0, 999.0),
            (6.0, 1400.0),
        ],
        "Ibrido": [(4.0, 90.0), (5.0, 113.0), (6.0, 136.0)],
        "PHEV": [*noisy_points[:10], (1e9, 30.0), (1e-9, 1e6)],
    }
    invalid_points = [(0.0, 100.0), (5.0, -1.0), (5.0, None)]
    records_df = make_co2_records(
        spark,
        [
            *zip((PETROL, HYBRID, PLUG_IN), points_by_fuel.values(), strict=True),
            (PETROL, invalid_points),
        ],
    )
    fits = {
        fit.tipo_di_alimentazione: fit for fit in fit_co2_lines(records_df).collect()
    }
    assert fits.keys() == points_by_fuel.keys()
    for fuel, points in points_by_fuel.items():
        slopes = [
            (y2 - y1) / (x2 - x1)
            for (x1, y1), (x2, y2) in combinations(points, 2)
            if x1 != x2
        ]
        assert_near_optimal_fit(fits[fuel], *np.array(points).T, slopes)


def test_co2_fit_is_skipped_when_fuel_consumption_is_constant(spark):
    assert (
        fit_co2_lines(
            make_co2_records(spark, [(PETROL, [(5.0, 100.0), (5.0, 120.0)])])
        ).collect()
        == []
    )


@pytest.mark.parametrize("absurd", [(5.0, 1.7e308), (1e30, 120.0)])
def test_co2_fit_is_robust_to_extreme_outliers(spark, absurd):
    points = [
        (4.0, 90.0),
        (5.0, 113.0),
        (6.0, 136.0),
        (7.0, 159.0),
        (8.0, 182.0),
        absurd,
        absurd,
    ]
    [fit] = fit_co2_lines(make_co2_records(spark, [(PETROL, points)])).collect()
    baseline_lines = [(-2.0, 23.0), (136.0, -16e-30)]
    min_mae = min(
        sum(abs(y - intercept - slope * x) / len(points) for x, y in points)
        for intercept, slope in baseline_lines
    )
    assert fit.mean_abs_error <= 1.01 * min_mae


def test_co2_fits_are_near_optimal_on_sample_data(spark, sample_archive):
    sql = """SELECT tipo_di_alimentazione AS fuel, consumo_misto_wltp_l100km AS x, emissioni_co2_gkm AS y
        FROM valid_records WHERE x > 0 AND y > 0"""
    points_by_fuel = dict(
        list(run_sql(sample_archive, with_views(sql)).to_pandas().groupby("fuel"))
    )
    fits = queries.co2_consumption_robust_fit(spark, sample_archive).collect()
    assert sorted(fit.tipo_di_alimentazione for fit in fits) == sorted(points_by_fuel)
    for fit in fits:
        points = points_by_fuel[fit.tipo_di_alimentazione]
        assert_near_optimal_fit(
            fit, points.x.to_numpy(), points.y.to_numpy(), np.arange(-5, 40, 0.02)
        )


def assert_valid_segments(vehicles):
    log_features = np.log(vehicles[list(SPEC_MEASURES)].to_numpy())
    has_variance = np.ptp(log_features, axis=0) > 0
    points = np.where(
        has_variance, log_features - log_features.mean(axis=0), 0
    ) / np.where(has_variance, log_features.std(axis=0), 1)
    labels = vehicles.segment_no.to_numpy() - 1
    assert set(labels) == set(range(min(5, len(np.unique(log_features, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    assert np.all(np.diff(centroids[:, 2]) >= -1e-12)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert vehicles.centre_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    points_by_price = points[np.lexsort((vehicles.id, vehicles.prezzo_base_eur))]
    price_bands = [band for band in np.array_split(points_by_price, 5) if len(band)]
    assert (
        np.sum(assigned_distances**2)
        <= sum(np.sum((band - band.mean(axis=0)) ** 2) for band in price_bands) + 1e-9
    )


def test_segments_are_valid_on_sample_data(spark, sample_archive):
    vehicles = queries.vehicle_segments(spark, sample_archive).toPandas()
    sql = """SELECT id FROM vehicle_specs WHERE id IS NOT NULL GROUP BY id
        HAVING max(potenza_cv) > 0 AND max(velocita_max_kmh) > 0 AND max(prezzo_base_eur) > 0"""
    assert sorted(vehicles.id) == sorted(run_sql(sample_archive, sql)["id"].to_pylist())
    assert_valid_segments(vehicles)


@pytest.mark.parametrize(
    "usable",
    [
        [spec(1)],
        [spec(n, power=90 + n % 3) for n in range(20)],
        [
            *(spec(n) for n in range(60)),
            *(spec(100 + n, 100 + n, 200, 1e6 + n) for n in range(4)),
        ],
        [spec(n, 1.1**n, 1.1**n, 1.1**n) for n in range(23)],
    ],
    ids=[
        "one vehicle",
        "three distinct points",
        "mostly copies",
        "price bands are best",
    ],
)
def test_segments_are_valid_on_degenerate_catalogues(spark, usable):
    unusable = [
        spec(None),
        spec(-1, price=0),
        spec(-2, power=None),
        spec(1, None, None, None),
    ]
    vehicles = segment_vehicles(make_specs_df(spark, usable + unusable)).toPandas()
    assert len(vehicles) == len(usable)
    assert_valid_segments(vehicles)


def test_price_model_beats_median_baseline_without_label_leakage(spark, sample_archive):
    predictions = (
        queries.price_estimate(spark, sample_archive).toPandas().sort_values("id")
    )
    train, test = (
        predictions[predictions.split_role == role] for role in ("train", "test")
    )
    assert len(test) >= 100
    assert set(test.id % 5) == {0}
    log_mae = np.abs(np.log(test.estimated_price / test.known_price)).mean()
    assert (
        log_mae
        <= 0.3 * np.abs(np.log(train.known_price.median() / test.known_price)).mean()
    )

    perturbed_specs_df = read_table(spark, sample_archive, "vehicle_specs").selectExpr(
        "* EXCEPT (prezzo_base_eur)",
        "prezzo_base_eur * if(id % 5 = 0, 100, 1) AS prezzo_base_eur",
    )
    rerun_predictions = estimate_prices(perturbed_specs_df).toPandas().sort_values("id")
    assert rerun_predictions.estimated_price.to_numpy() == pytest.approx(
        predictions.estimated_price.to_numpy(), rel=1e-9
    )


@pytest.mark.parametrize("n_train", [0, 1, 4])
def test_every_vehicle_gets_plausible_price_given_any_training_data(spark, n_train):
    train_specs = [spec(n, 50 * n, 150 + n, 10_000 * n) for n in range(1, n_train + 1)]
    edge_case_specs = [
        spec(5, 1e300, 1e-300),
        spec(6, None, None, 0, marca=None),
        spec(7, -1, 0, None, marca="Unseen"),
        spec(8, -1, 0, -5, marca="Unseen"),
    ]
    predictions = collect_sorted(
        estimate_prices(
            make_specs_df(spark, [*train_specs, *edge_case_specs, spec(None)])
        )
    )
    assert [role for _, role, _, _ in predictions] == ["train"] * n_train + ["test"] + [
        "unpriced"
    ] * 3
    assert all(
        1e3 < price < 1e6 if n_train else price is None for *_, price in predictions
    )
    assert predictions[-1][-1] == predictions[-2][-1]


def test_power_class_model_beats_majority_baseline_without_label_leakage(
    spark, sample_archive
):
    predictions = (
        queries.power_class_prediction(spark, sample_archive)
        .toPandas()
        .sort_values("id")
    )
    train, test = (
        predictions[predictions.split_role == role] for role in ("train", "test")
    )
    assert len(test) >= 100
    majority_class = train.known_class.mode()[0]
    assert (test.predicted_class == test.known_class).mean() >= (
        test.known_class == majority_class
    ).mean() + 0.2

    records_df, specs_df = read_records_and_specs(spark, sample_archive)
    perturbed_specs_df = specs_df.selectExpr(
        "id", "potenza_cv * if(id % 5 = 0, 100, 1) AS potenza_cv"
    )
    rerun_predictions = (
        predict_power_classes(records_df, perturbed_specs_df)
        .toPandas()
        .sort_values("id")
    )
    assert list(rerun_predictions.predicted_class) == list(predictions.predicted_class)


def test_every_reported_vehicle_gets_a_power_class(spark):
    records = [
        record(1),
        record(5, autonomia_km=1e308),
        record(6, autonomia_km=-1.0),
        record(None),
    ]
    records_df = make_records_df(spark, records)
    specs = [spec(5, 90), spec(5, 250, marca="Other"), spec(6, None)]
    assert collect_sorted(
        predict_power_classes(records_df, make_specs_df(spark, [*specs, spec(1, 150)]))
    ) == [
        (1, "train", "Media", "Media"),
        (5, "test", "Veloce", "Media"),
        (6, "unknown", None, "Media"),
    ]
    assert (
        collect_sorted(
            predict_power_classes(records_df, make_specs_df(spark, specs)),
            "predicted_class",
        )
        == [("Veloce",)] * 3
    )
