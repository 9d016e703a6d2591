"""End-to-end CLI tests, from input files to output tables."""

import os
import signal
import uuid

import pytest

from carstrata.cli import main
from carstrata.streaming.job import RunningJob
from tests.builders import (
    CSV_HEADER,
    at,
    record,
    make_records_df,
    collect_sorted,
    write_lines,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that points the named options at directories under tmp_path and returns stdout."""
    write_lines(
        tmp_path / "feed" / "a.json",
        {"id": 2, "marca": "Alba", "modello": "Uno"},
        {"id": 1},
    )
    write_lines(tmp_path / "catalogue" / "a.csv", CSV_HEADER)

    def run_command(command, *path_options):
        main(
            [
                *command.split(),
                *(f"--{name}={tmp_path / name}" for name in path_options),
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_landed_table_commands(spark, tmp_path, run):
    stdout = run("ingest", "feed", "table", "progress", "schema")
    assert stdout == "2 records processed; new columns: id, marca, modello\n"
    assert "Termico" in run("fuel", "table")
    run("check", "table", "save")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "save")), "id", "id_rank"
    ) == [(1, 1), (2, 2)]
    run("monthly", "table", "target")
    assert len(list(tmp_path.glob("target/version-*/arrival_month=*/*.parquet"))) == 1


def test_warehouse_commands(spark, tmp_path, run):
    database = f"test_{uuid.uuid4().hex}"
    assert "silver_veicoli" in run(
        f"update --database {database}", "feed", "catalogue", "output"
    )
    assert "Veloce" in run(
        f"gold gold_per_classe_potenza --database {database}", "output"
    )
    write_lines(tmp_path / "catalogue" / "a.csv", CSV_HEADER, "2,Alba,Uno,90,180,20000")
    run(f"repair --database {database}", "catalogue", "output")
    assert "Lenta" in run(
        f"gold gold_per_classe_potenza --database {database}", "output"
    )
    run(f"follow quarantine --database {database}", "output")
    assert collect_sorted(
        spark.table(f"{database}.silver_quarantine"), "id", "failed_rules"
    ) == [(1, "marca valida")]
    assert len(run(f"superseded --database {database}", "output").splitlines()) == 3
    assert "[id, marca, modello]" in run(f"runs --database {database}", "output")
    assert "modello" in run(f"columns --database {database}", "output")
    write_lines(tmp_path / "feed" / "b.json", {"id": 3})
    run("backlog", "feed", "output", "save")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "save")), "n_records", "n_in_bronze_consumi"
    ) == [(1, 0)]


def test_runs_report_by_name(run, odd_archive):
    assert "potenza_valida" in run(f"report rule_set_trial --dataset {odd_archive}")


def test_rule_option_adds_custom_rules_to_metrics(spark, tmp_path, run):
    database = f"test_{uuid.uuid4().hex}"
    run(
        f"update --database {database} --rule odd=id%2=1 --max-files 1",
        "feed",
        "catalogue",
        "output",
    )
    run(f"metrics --database {database}", "output", "save")
    metrics = collect_sorted(
        spark.read.parquet(str(tmp_path / "save")), "rule_name", "n_failed", "n_kept"
    )
    assert metrics == [("id_valido", 0, 0), ("marca valida", 1, 0), ("odd", 1, 0)]
    with pytest.raises(SystemExit):
        run("update --rule nameless", "feed", "catalogue", "output")


def test_editions_are_stored_and_merged_into_history(spark, tmp_path, run):
    database = f"test_{uuid.uuid4().hex}"
    for published_at, price in [
        ("2025-01-01", 20_000),
        ("2025-04-01T02:00+02:00", 21_000),
        ("2025-04-01", 99),
    ]:
        write_lines(
            tmp_path / "catalogue" / "a.csv", CSV_HEADER, f"2,Alba,Uno,90,180,{price}"
        )
        run(
            f"edition --database {database} --published-at {published_at}",
            "catalogue",
            "output",
        )
    assert collect_sorted(
        spark.table(f"{database}.spec_history"),
        "valid_from",
        "valid_to",
        "prezzo_base_eur",
    ) == [
        (at("2025-01-01"), at("2025-04-01"), 20_000),
        (at("2025-04-01"), None, 21_000),
    ]
    with pytest.raises(ValueError, match="newer than"):
        run(
            f"edition --database {database} --published-at 2025-02-01",
            "catalogue",
            "output",
        )

    march_timestamp = at("2025-03-01").timestamp()
    os.utime(tmp_path / "feed" / "a.json", (march_timestamp, march_timestamp))
    run(f"update --database {database} --by-edition", "feed", "catalogue", "output")
    silver_df = spark.table(f"{database}.silver_veicoli")
    assert collect_sorted(silver_df, "edition_at", "prezzo_base_eur") == [
        (at("2025-01-01"), 20_000)
    ]


def test_ingest_watch_runs_until_sigterm(tmp_path, run, monkeypatch):
    handlers = {}

    def add_file_and_request_stop(job):
        write_lines(tmp_path / "feed" / "b.json", {"id": 3, "marca": "Borea"})
        job.catch_up()
        handlers[signal.SIGTERM]()
        return True

    monkeypatch.setattr(signal, "signal", handlers.__setitem__)
    monkeypatch.setattr(RunningJob, "is_healthy", add_file_and_request_stop)
    run("ingest --watch --poll-seconds 0.1", "feed", "table", "progress", "schema")
    assert "Borea" in run("makes", "table")


def test_format_option_selects_landed_table_format(spark, tmp_path, run):
    make_records_df(spark, [record(1)]).write.orc(str(tmp_path / "table"))
    assert "Termico" in run("fuel --format orc", "table")


def test_infer_types_option_and_withdraw_command(spark, tmp_path, run):
    database = f"test_{uuid.uuid4().hex}"
    write_lines(
        tmp_path / "catalogue" / "a.csv",
        f"{CSV_HEADER},posti",
        "2,Alba,Uno,90,180,20000,5",
    )
    write_lines(tmp_path / "feed" / "50%.json", {"id": 3, "marca": "Alba"})
    run(f"update --database {database} --infer-types", "feed", "catalogue", "output")
    run(f"withdraw {tmp_path}/feed/50%.json --database {database}", "output")
    assert collect_sorted(spark.table(f"{database}.silver_veicoli"), "id", "posti") == [
        (2, 5)
    ]
