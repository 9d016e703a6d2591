"""Tests for ingesting JSON files and reading the CSV catalogue. The malformed lines are synthetic."""

import os
from unittest.mock import Mock

import pytest

from carstrata.catalogue.lines import find_invalid_lines, infer_column_types
from carstrata.plans.landed import (
    check_landed,
    run_fuel_analysis,
    ingest_and_report,
    summarize_landed_makes,
)
from carstrata.quality.landing import compute_consumer_backlog
from carstrata.session import settings
from carstrata.sources.bronze import load_specs, read_landed
from carstrata.sources.files import (
    BatchLimit,
    read_catalogue,
    read_lines,
    read_numbered_lines,
)
from carstrata.streaming.ingest import (
    FeedIngest,
    IngestReport,
    get_column_history,
    ingest_feed,
    watch_feed,
)
from tests.builders import (
    CSV_HEADER,
    ELECTRIC,
    record,
    make_records_df,
    collect_sorted,
    fail_after_first_batch,
    write_lines,
)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def test_ingest_preserves_raw_data(warehouse, feed):
    invalid_key_line = '{"id": "V-9", "Marca": "Alba", "emissioni_co2_gkm": "n/d", "file_path": "mine"}'
    write_lines(
        feed / "2025" / "a.json",
        '{"id": 9007199254740993.0, "marca": " Z\\u00e9ro", "modello": 2.50, "emissioni_co2_gkm": " 7.1 "}',
        invalid_key_line,
        "",
        "  ",
        '{"id": 3, "marca": "Al',
    )
    ingest = FeedIngest.into(warehouse, "landed", str(feed))
    assert ingest.run().n_processed == 3
    records_df = ingest.table.records()
    assert collect_sorted(
        records_df,
        "id",
        "marca",
        "modello",
        "emissioni_co2_gkm",
        "autonomia_km",
        "is_broken",
    ) == [
        (None, None, None, None, None, False),
        (None, None, None, None, None, True),
        (9007199254740993, " Zéro", "2.50", 7.1, None, False),
    ]
    stored_df = warehouse.spark.table(ingest.table.entry.name)
    assert collect_sorted(
        stored_df, "id", "emissioni_co2_gkm", "file_path", "@is_broken", "@line_text"
    ) == [
        (None, None, None, True, '{"id": 3, "marca": "Al'),
        ("9007199254740993.0", " 7.1 ", None, False, None),
        ("V-9", "n/d", "mine", False, invalid_key_line),
    ]


def test_ingests_each_file_exactly_once_and_evolves_schema(spark, warehouse, feed):
    def make_ingest():
        return FeedIngest.into(warehouse, "landed", str(feed), BatchLimit(max_files=1))

    assert make_ingest().run() == IngestReport(0, 0, ())
    write_lines(feed / "a.json", {"id": 1}, {"id": 1})
    write_lines(feed / "b.json", {"id": 2})
    write_lines(feed / "blank.json", "")
    assert make_ingest().run() == IngestReport(3, 3, ("id",))
    files_before = set(make_ingest().table.read().inputFiles())

    write_lines(feed / "c.json", {"id": 3, "ricarica": {"kw": 11}, "lotto": None})
    os.utime(feed / "c.json", (1e9, 1e9))
    fail_after_first_batch(make_ingest().run)
    assert make_ingest().run() == IngestReport(0, 4, ())

    table = make_ingest().table
    assert collect_sorted(spark.table(table.entry.name), "id", "ricarica") == [
        ("1", None),
        ("1", None),
        ("2", None),
        ("3", '{"kw":11}'),
    ]
    assert collect_sorted(table.column_fill()) == [
        ("id", 4, 0),
        ("lotto", 0, 4),
        ("ricarica", 1, 3),
    ]
    assert files_before < set(table.read().inputFiles())


def test_run_log_records_added_rows_and_columns(spark, warehouse, feed):
    ingest = FeedIngest.into(warehouse, "landed", str(feed))
    write_lines(feed / "a.json", {"id": 1}, "broken")
    ingest.run()
    write_lines(
        feed / "b.json", {"id": 2, "classe_euro": "6e"}, '{"only_here": 1} junk'
    )
    ingest.run()
    ingest.run()
    runs_df = spark.table(f"{warehouse.database}.landed_runs").filter(
        "finished_at IS NOT NULL"
    )
    assert collect_sorted(runs_df.drop("finished_at")) == [
        (1, 2, 2, ["id"]),
        (2, 2, 4, ["classe_euro"]),
        (3, 0, 4, []),
    ]
    assert collect_sorted(get_column_history(ingest.table, runs_df)) == [
        ("classe_euro", 2, 1, 3),
        ("id", 1, 2, 2),
    ]


def test_stable_schema_is_read_in_one_pass_without_missing_new_keys(
    warehouse, feed, monkeypatch
):
    ingest = FeedIngest.into(warehouse, "landed", str(feed))
    widen_spy = Mock(wraps=ingest.schema.widen)
    monkeypatch.setattr(ingest.schema, "widen", widen_spy)
    batches = [
        [{"id": 1}],
        [{"id": 2}],
        [{"id": 3, "Marca": "can't be a column"}, '{"in_a_broken_line": 1} junk'],
        [{"id": 4}, {"id": 5, "classe_euro": "6e"}],
    ]
    call_counts = []
    for index, lines in enumerate(batches):
        write_lines(feed / f"{index}.json", *lines)
        report = ingest.run()
        call_counts.append(widen_spy.call_count)
    assert call_counts == [1, 2, 2, 3]
    assert report == IngestReport(2, 6, ("classe_euro",))
    assert collect_sorted(
        ingest.table.read().filter("id > 3"), "id", "classe_euro"
    ) == [("4", None), ("5", "6e")]


def test_line_numbers_are_correct_across_splits_and_packed_files(spark, feed):
    line_counts = {"long.json": 3000, "short.json": 3, "shorter.json": 2}
    for name, n_lines in line_counts.items():
        write_lines(
            feed / name, *(str(n) if n % 7 else "" for n in range(1, n_lines + 1))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = collect_sorted(
            read_numbered_lines(spark, str(feed)), "file_path", "line_no", "line_text"
        )
    assert [
        (path.rpartition("/")[2], line_no, text) for path, line_no, text in rows
    ] == [
        (name, n, str(n) if n % 7 else "")
        for name, n_lines in line_counts.items()
        for n in range(1, n_lines + 1)
    ]


def test_schema_evolution_handles_thousands_of_keys(warehouse, feed):
    ingest = FeedIngest.into(warehouse, "landed", str(feed))
    second_batch_start = 1500
    for name, ids in {
        "a.json": range(second_batch_start),
        "b.json": range(second_batch_start, 2100),
    }.items():
        write_lines(feed / name, *({"id": n, f"key_{n:04}": n} for n in ids))
        ingest.run()
    assert collect_sorted(get_column_history(ingest.table, ingest.runs.read())) == [
        ("id", 1, 2100, 0),
        *(
            (f"key_{n:04}", 1 if n < second_batch_start else 2, 1, 2099)
            for n in range(2100)
        ),
    ]


@pytest.mark.parametrize("depth", [1200, 50_000])
def test_parses_deeply_nested_json(warehouse, feed, depth):
    nested_json = '[{"a":' * depth + '"]\\"é"' + "}]" * depth
    lines = [
        f'{{"id": 1, "extra": {nested_json}, "marca": "Alba", "n": {"9" * 1500}}}',
        f'{{"id": 2, "other": [{nested_json},]}}',
    ]
    write_lines(feed / "a.json", *lines)
    ingest = FeedIngest.into(warehouse, "landed", str(feed))
    assert ingest.run().new_columns == ("extra", "id", "marca", "n")
    assert collect_sorted(
        ingest.table.read(), "id", "marca", "extra", "@is_broken"
    ) == [
        (None, None, None, True),
        ("1", "Alba", nested_json, False),
    ]


def test_running_ingest_can_be_read_by_path_stopped_and_resumed(spark, tmp_path, feed):
    table_path, *state_paths = (
        str(tmp_path / name) for name in ("table", "progress", "schema")
    )
    with watch_feed(
        spark, str(feed), table_path, *state_paths, poll_seconds=0.1
    ) as job:
        assert collect_sorted(summarize_landed_makes(spark, table_path)) == []
        write_lines(
            feed / "a.json",
            {"id": 1, "marca": "Alba"},
            {"id": 1, "marca": "Alba"},
            "broken",
        )
        job.catch_up()
        assert collect_sorted(summarize_landed_makes(spark, table_path)) == [
            (None, 1, 1, 0),
            ("Alba", 2, 0, 1),
        ]
    write_lines(feed / "b.json", {"id": 2})
    assert ingest_feed(spark, str(feed), table_path, *state_paths) == IngestReport(
        1, 4, ()
    )


@pytest.mark.parametrize("table_format", ["orc", "json"])
def test_reads_landed_table_in_specified_format(spark, tmp_path, table_format):
    path = str(tmp_path / "table")
    make_records_df(spark, [record(2, **ELECTRIC), record(1)]).write.save(
        path, table_format
    )
    assert collect_sorted(check_landed(spark, path, table_format), "id", "id_rank") == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted(
        run_fuel_analysis(spark, path, table_format), "tipo_alimentazione"
    ) == [("Elettrico",), ("Termico",)]


def test_line_numbers_preserve_order_across_file_splits(spark, tmp_path, feed):
    write_lines(feed / "a.json", *({"id": n} for n in range(1000)))
    table_path, checkpoint_path, schema_path = (
        str(tmp_path / name) for name in ("table", "progress", "schema")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        ingest_feed(spark, str(feed), table_path, checkpoint_path, schema_path)
    line_numbers, ids = zip(
        *collect_sorted(read_landed(spark, table_path), "line_no", "id"), strict=True
    )
    assert list(ids) == list(range(1000))
    assert len(set(line_numbers)) == 1000
    assert check_landed(spark, table_path).select("id", "id_rank", "total_rows").tail(
        1
    ) == [(999, 1000, 1000)]

    with pytest.raises(ValueError, match="other progress"):
        ingest_feed(
            spark, str(feed), table_path, str(tmp_path / "lost progress"), schema_path
        )


def test_consumers_ingest_files_independently(spark, warehouse, feed):
    consumers = {
        name: FeedIngest.into(warehouse, name, str(feed)) for name in ("slow", "fast")
    }
    write_lines(feed / "a.json", {"id": 1}, "")
    consumers["slow"].run()
    write_lines(feed / "b.json", {"id": 2}, "broken")
    write_lines(feed / "c.json", "")
    consumers["fast"].run()
    records_by_consumer = {
        name: consumer.table.records() for name, consumer in consumers.items()
    }
    backlog = collect_sorted(
        compute_consumer_backlog(read_lines(spark, str(feed)), records_by_consumer)
    )
    assert [(path[-6:], *counts) for path, *counts in backlog] == [
        ("a.json", 1, 1, 1, 0),
        ("b.json", 2, 0, 2, 2),
        ("c.json", 0, 0, 0, 0),
    ]


def test_ingest_and_report_counts_invalid_and_malformed_records(warehouse, feed):
    write_lines(
        feed / "a.json",
        ELECTRIC | {"emissioni_co2_gkm": 0, "accelerazione_0_100_s": 1.005},
        {"id": 1, "emissioni_co2_gkm": "120.25", "autonomia_km": 700.5},
        "broken",
    )
    assert ingest_and_report(warehouse, str(feed)).collect() == [
        ("Elettrico", 1, 0.0, 1.01, None),
        ("Termico", 2, 120.3, None, 701.0),
    ]


def test_catalogue_load_is_idempotent(warehouse, tmp_path):
    lines = [
        '1, Alba,"Due, 3 porte", 90 ,1.8e2,"9500,00"',
        "",
        "  ",
        '2.5,"",Uno',
        "3,Alba,Uno,NaN,n/d,100,spare",
    ]
    write_lines(tmp_path / "specs.csv", CSV_HEADER, *lines)
    load_specs(warehouse, str(tmp_path / "specs.csv"))
    assert collect_sorted(load_specs(warehouse, str(tmp_path / "specs.csv"))) == [
        (None, None, "Uno", None, None, None),
        (1, " Alba", "Due, 3 porte", 90.0, 180.0, None),
        (3, "Alba", "Uno", None, None, 100.0),
    ]


def test_catalogue_columns_are_resolved_from_header(spark, tmp_path):
    specs_dir = tmp_path / "specs"
    write_lines(
        specs_dir / "a.csv", "posti a sedere,potenza_cv,id", "5,n/d,1", "2,90,2"
    )
    catalogue_df = read_catalogue(spark, str(specs_dir), infer_types=True)
    assert catalogue_df.dtypes == [
        ("posti a sedere", "int"),
        ("potenza_cv", "double"),
        ("id", "bigint"),
    ]
    assert collect_sorted(catalogue_df) == [(2, 90.0, 2), (5, None, 1)]

    write_lines(specs_dir / "b.csv", "id,potenza_cv,posti a sedere", "3,90,5")
    with pytest.raises(Exception, match="lacks the header of the other files"):
        read_catalogue(spark, str(specs_dir)).collect()


def test_tab_only_lines_wide_lines_and_repeated_headers_produce_rows(spark, tmp_path):
    path = tmp_path / "specs.csv"
    wide_line = '1,Alba,"Uno, ""S""",90,180,20000' + ",spare" * 20_994
    write_lines(path, CSV_HEADER, "\t", " \t ", wide_line, CSV_HEADER)
    assert collect_sorted(
        read_catalogue(spark, str(path)), "id", "modello", "prezzo_base_eur"
    ) == [
        (None, None, None),
        (None, None, None),
        (None, "modello", None),
        (1, 'Uno, "S"', 20_000),
    ]
    lines_df = read_numbered_lines(spark, str(path))
    assert collect_sorted(find_invalid_lines(lines_df), "line_no", "n_fields") == [
        (2, 1),
        (3, 1),
        (4, 21_000),
        (5, 6),
    ]
    assert collect_sorted(
        infer_column_types(lines_df.filter("line_no = 4")), "column_no", "inferred_type"
    )[-1] == (6, "int")


def test_infers_narrowest_type_for_extra_columns_across_files(spark, tmp_path):
    header = "id,small,large,real,text,day,empty"
    write_lines(
        tmp_path / "specs" / "a.csv",
        header,
        "1, 5 ,1,1,1,2025-01-01, ",
        "2,,2,2,2,2025-01-02",
    )
    write_lines(
        tmp_path / "specs" / "b.csv", header, "3,-7,5000000000,1e3,NaN,2025-01-03,"
    )
    catalogue_df = read_catalogue(spark, str(tmp_path / "specs"), infer_types=True)
    assert [dtype for _, dtype in catalogue_df.dtypes[1:]] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert collect_sorted(catalogue_df, "small", "large", "real") == [
        (None, 2, 2),
        (-7, 5_000_000_000, 1000),
        (5, 1, 1),
    ]
