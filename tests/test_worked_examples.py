"""Tests for reports, using inputs small enough to calculate the expected results by hand."""

from datetime import date, timedelta

from pytest import approx

from carstrata.analytics.market import makes_cleaned
from carstrata.catalogue.editions import compute_price_index
from carstrata.quality.delivery import (
    find_corrected_reports,
    compute_late_arrival_rates,
)
from carstrata.quality.matching import count_class_transitions
from carstrata.quality.records import resolve_fuel_type_conflicts
from carstrata.quality.validation import find_anomalous_files
from carstrata.schemas import EDITION_TYPES
from tests.builders import (
    HYBRID,
    PETROL,
    PLUG_IN,
    at,
    make_df,
    record,
    make_records_df,
    collect_sorted,
    spec,
    make_specs_df,
)

JANUARY, FEBRUARY, MARCH, APRIL = (at(f"2025-{month:02}-01") for month in range(1, 5))


def test_anomalous_file_requires_significant_drop_rate_and_minimum_drop_count(spark):
    def make_file_records(file_path, n_records, n_dropped):
        return [
            record(None if i < n_dropped else i, file_path=file_path)
            for i in range(n_records)
        ]

    # 20 of 1,000 records are dropped, so a file of 100 expects 2 drops (stddev 1.4); 16 drops give a z-score of 10.
    records = (
        make_file_records("bad", 100, 16)
        + make_file_records("tiny", 4, 4)
        + make_file_records("good", 896, 0)
    )
    anomalous_df = find_anomalous_files(make_records_df(spark, records))
    assert collect_sorted(
        anomalous_df, "file_path", "n_records", "n_dropped", "usual_rate", "deviations"
    ) == [("bad", 100, 16, approx(0.02), approx(10))]


def test_record_is_late_only_when_delay_exceeds_threshold(spark):
    delays = [
        timedelta(hours=-1),
        timedelta(hours=1),
        timedelta(hours=1, seconds=1),
        timedelta(days=2),
    ]
    records = [record(1, sent_at=MARCH - delay) for delay in delays] + [
        record(1),
        record(None, sent_at=JANUARY),
    ]
    assert collect_sorted(
        compute_late_arrival_rates(make_records_df(spark, records), (1, 24))
    ) == [
        (date(2025, 3, 1), 1, 2, 4, 0.5),
        (date(2025, 3, 1), 24, 1, 4, 0.25),
    ]


def test_redelivered_original_does_not_revert_correction(spark):
    original = record(1, sent_at=JANUARY, arrived_at=JANUARY, autonomia_km=70.0)
    corrected = original | {
        "arrived_at": FEBRUARY,
        "autonomia_km": None,
        "accelerazione_0_100_s": 70.0,
    }
    duplicates = [record(2, sent_at=JANUARY)] * 2
    missing_sent_at = [record(3), record(3, autonomia_km=1.0)]
    records = [
        original,
        corrected,
        original | {"arrived_at": MARCH},
        *duplicates,
        *missing_sent_at,
    ]
    assert collect_sorted(find_corrected_reports(make_records_df(spark, records))) == [
        (1, JANUARY, 2, 3, FEBRUARY, "accelerazione_0_100_s,autonomia_km")
    ]


def test_fuel_type_conflicts_resolve_by_majority_then_precedence(spark):
    fuels_by_vehicle = {
        1: [PETROL, PETROL, HYBRID],
        2: [HYBRID, PLUG_IN],
        3: [PETROL, PETROL],
    }
    records = [
        record(vehicle_id, **fuel)
        for vehicle_id, fuels in fuels_by_vehicle.items()
        for fuel in fuels
    ]
    assert collect_sorted(
        resolve_fuel_type_conflicts(make_records_df(spark, records))
    ) == [(1, "Termico", 3, 1), (2, "PHEV", 2, 1)]


def test_makes_cleaned_deduplicates_reports_and_keys_and_normalizes_spelling(spark):
    original = record(1, sent_at=JANUARY, accelerazione_0_100_s=99.0)
    records = [
        original,
        original | {"arrived_at": APRIL, "accelerazione_0_100_s": 9.0},
        *[record(2, accelerazione_0_100_s=12.0)] * 2,
        record(3, marca=" ALBA", accelerazione_0_100_s=6.0),
    ]
    specs = [
        spec(1, 100, 150, 10_000),
        spec(1, 80, 160, 10_000),
        spec(2, 201, 200, 30_001),
    ]
    cleaned_df = makes_cleaned(
        make_records_df(spark, records), make_specs_df(spark, specs)
    )
    assert collect_sorted(cleaned_df) == [("Alba", 3, 150.5, 9.0, 180.0, 20_001)]


def test_price_index_ignores_newly_added_models(spark):
    prices_by_edition = {
        JANUARY: {1: 100, 2: 100},
        FEBRUARY: {1: 400, 2: 100, 3: 9000},
        MARCH: {1: 100, 2: 0, 3: 9000},
    }
    editions = [
        spec(vehicle_id, price=price) | {"published_at": published_at}
        for published_at, prices in prices_by_edition.items()
        for vehicle_id, price in prices.items()
    ]
    assert collect_sorted(
        compute_price_index(make_df(spark, EDITION_TYPES, editions))
    ) == [
        ("Alba", FEBRUARY, 2, 1, 0, approx(2), approx(200)),
        ("Alba", MARCH, 2, 0, 1, approx(0.5), approx(100)),
    ]


def test_counts_class_transitions_between_catalogue_versions(spark):
    records_df = make_records_df(spark, map(record, [1, 1, 2, 3, 4, None]))
    old_specs_df = make_specs_df(spark, [spec(1, 100), spec(2, 90), spec(3, None)])
    new_specs_df = make_specs_df(
        spark, [spec(1, 90), spec(1, 101), spec(2, 200), spec(4, 201)]
    )
    assert collect_sorted(
        count_class_transitions(records_df, old_specs_df, new_specs_df)
    ) == [
        ("Lenta", "Media", 3, 2),
        ("Veloce", "unlisted", 1, 1),
        ("unlisted", "Veloce", 1, 1),
    ]
