"""Tests for reports on the tables and files of a live warehouse. The malformed lines are synthetic."""

from carstrata.catalogue.history import store_edition
from carstrata.cli import REPORTS
from carstrata.plans.medallion import Medallion
from carstrata.sources.datasets import DATASET_TABLES, read_table
from tests.builders import (
    CSV_HEADER,
    at,
    collect_sorted,
    spec,
    make_specs_df,
    write_lines,
)


def test_reports_run_on_live_warehouse(spark, warehouse, tmp_path):
    matched, unmatched = (
        {"id": vehicle_id, "marca": "Alba", "modello": "Uno"} for vehicle_id in (1, 2)
    )
    write_lines(tmp_path / "feed" / "a.json", matched, "", "cut off {", unmatched)
    write_lines(
        tmp_path / "specs.csv",
        CSV_HEADER,
        "1,Alba,Uno,90,180,20000",
        "3,Alba,Uno,90,180,n/d",
    )
    Medallion(warehouse, str(tmp_path / "feed"), str(tmp_path / "specs.csv")).update()

    def run_report(name, *columns):
        return collect_sorted(REPORTS[name](spark, warehouse.root.path), *columns)

    for name, types in DATASET_TABLES.items():
        assert dict(read_table(spark, warehouse.root.path, name).dtypes) == types
    assert run_report("raw_fuel_analysis", "tipo_alimentazione", "n_veicoli") == [
        ("Termico", 3)
    ]
    assert run_report("silver_quarantine", "failed_rules") == [
        ("id_valido,marca valida",)
    ]
    assert run_report("spec_match_audit", "outcome", "n_records") == [
        ("matched", 1),
        ("unknown_id", 1),
    ]
    assert run_report("feed_broken_lines", "line_no", "line_text") == [(3, "cut off {")]
    assert run_report("spec_faulty_lines", "line_no", "n_bad_numbers") == [(3, 1)]

    store_edition(warehouse, make_specs_df(spark, [spec(2, 150)]), at("2025-04-01"))
    assert run_report("spec_swap_preview") == [
        ("Lenta", "unlisted", 1, 1),
        ("unlisted", "Media", 1, 1),
    ]
