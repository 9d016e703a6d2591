"""Tests that compare each report with its cross-check SQL query."""

import pytest

from carstrata.cli import REPORTS
from carstrata.crosscheck import crosscheck_sql, with_views
from carstrata.plans import queries as plans
from carstrata.session import settings
from carstrata.streaming.queries import silver_vehicles
from tests.compare import assert_same_rows, run_sql

CROSS_CHECKED = [name for name, report in REPORTS.items() if crosscheck_sql(report)]
EMPTY_INPUT_ROW_COUNTS = {
    "silver_rule_metrics": 2,
    "specs_schema_inference": 6,
    "feed_column_profile": 10,
}


@pytest.fixture(params=["odd_archive", "sample_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", CROSS_CHECKED)
def test_report_matches_crosscheck_sql(spark, archive, name):
    assert_same_rows(
        REPORTS[name](spark, archive), run_sql(archive, crosscheck_sql(REPORTS[name]))
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_silver_matches_sql_view_except_for_ingestion_timestamp(
    spark, archive, broadcast_limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        silver = silver_vehicles(spark, archive).toArrow()
    assert silver["ingested_at"].null_count == 0
    actual = silver.drop_columns("ingested_at")
    assert_same_rows(
        actual,
        run_sql(
            archive, with_views(f"SELECT {', '.join(actual.column_names)} FROM silver")
        ),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_archive(spark, empty_archive, name):
    assert len(
        REPORTS[name](spark, empty_archive).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    ("report", "order", "descending"),
    [
        (plans.bronze_table_check, ["id"], False),
        (plans.raw_fuel_analysis, ["media_co2_gkm"], False),
        (plans.gold_by_fuel_type, ["media_prezzo_eur"], False),
        (plans.gold_by_make, ["potenza_media_cv", "media_velocita_max"], True),
        (plans.gold_by_power_class, ["potenza_media_cv", "media_velocita_max"], True),
    ],
)
def test_rows_are_sorted_with_null_as_lowest_value(
    spark, odd_archive, report, order, descending
):
    sort_keys = [
        [(row[column] is not None, row[column]) for column in order]
        for row in report(spark, odd_archive).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)
