"""Tests for data quality checks on reported measures, using injected anomalies."""

from datetime import date

from carstrata.quality.figures import (
    find_decimal_shifts,
    forward_fill_measures,
    compute_monthly_drift,
    find_outliers,
)
from carstrata.session import settings
from tests.builders import PLUG_IN, at, record, make_records_df, collect_sorted


def make_range_records(vehicle_id, *ranges_km, **overrides):
    return [
        record(vehicle_id, autonomia_km=distance, **overrides) for distance in ranges_km
    ]


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    records_df = make_records_df(
        spark,
        make_range_records(1, 199, 200, 500, 500, 550, 550, 600, 600, 900, 901, None),
    )
    assert collect_sorted(find_outliers(records_df), "measure_value", "q1", "q3") == [
        (199, 500, 600),
        (901, 500, 600),
    ]


def test_detects_decimal_shifts_per_vehicle(spark):
    records = [
        *make_range_records(1, 700, 710, 690, 7050, 69, 0, -1, 999),
        *make_range_records(2, 7000, 7100),
        *make_range_records(None, 1, 1, 10),
    ]
    shifts_df = find_decimal_shifts(make_records_df(spark, records))
    assert collect_sorted(
        shifts_df, "id", "measure_value", "usual_value", "proposed_value"
    ) == [
        (1, 69, 700, 690),
        (1, 7050, 700, 705),
    ]


def test_detects_drift_in_month_reported_in_miles(spark):
    baseline_km = range(400, 800, 10)
    records = [
        row
        for month in range(1, 12)
        for row in make_range_records(
            1, *baseline_km, arrived_at=at(f"2025-{month:02}-15")
        )
    ]
    records += make_range_records(
        1, *(distance / 1.609 for distance in baseline_km), arrived_at=at("2025-12-15")
    )
    drift_by_month = dict(
        collect_sorted(
            compute_monthly_drift(make_records_df(spark, records)),
            "arrival_month",
            "stability_index",
        )
    )
    assert drift_by_month.pop(date(2025, 12, 1)) > 0.25
    assert max(drift_by_month.values()) < 0.1


def test_forward_fill_uses_last_non_null_value_and_restores_fuel_type(spark):
    incomplete = record(1, line_no=9, **PLUG_IN | {"consumo_misto_wltp_l100km": None})
    records = [
        record(1),
        record(1, **PLUG_IN, autonomia_km=0.0),
        incomplete,
        incomplete,
        record(1, marca=None),
        record(2),
    ]
    filled_df = forward_fill_measures(make_records_df(spark, records))
    assert collect_sorted(
        filled_df, "line_no", "autonomia_km", "n_filled", "tipo_di_alimentazione"
    ) == [
        (1, None, 0, "Termico"),
        (2, 0, 0, "PHEV"),
        (6, None, 0, "Termico"),
        (9, 0, 2, "PHEV"),
    ]


def test_forward_fill_spans_all_range_buckets_of_hot_key(spark):
    distances = [{10: 500.0, 4000: 600.0}.get(n) for n in range(6000)]
    filled_df = forward_fill_measures(
        make_records_df(
            spark,
            [
                *make_range_records(7, *distances),
                *make_range_records(8, *[None] * 2000),
            ],
        )
    )
    assert collect_sorted(filled_df.groupBy("id", "autonomia_km").count()) == [
        (7, None, 10),
        (7, 500, 3990),
        (7, 600, 2000),
        (8, None, 2000),
    ]


def test_forward_fill_deduplicates_and_keeps_plan_small_with_many_partitions(spark):
    records_df = make_records_df(
        spark,
        make_range_records(
            7, *(float(n) if n % 1000 == 0 else None for n in range(6000))
        ),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        filled_df = forward_fill_measures(
            records_df.union(records_df).localCheckpoint()
        )
        # Filtering on the range bucket would inline each step of the bucket search into all later steps.
        assert (
            filled_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("CASE WHEN")
            < 100
        )
        counts = collect_sorted(filled_df.groupBy("autonomia_km").count())
    assert counts == [(distance, 1000) for distance in range(0, 6000, 1000)]
