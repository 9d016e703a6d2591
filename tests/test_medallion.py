"""Tests for the medallion pipeline and its table maintenance. Corrupt lines and files are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from carstrata.catalogue.editions import edition_in_force
from carstrata.operators.rules import SILVER_RULES, Rule
from carstrata.plans.gold import GOLD_BY_POWER_CLASS, GOLD_TABLE_SPECS, GoldLayer
from carstrata.plans.medallion import (
    Medallion,
    SilverGoldPipeline,
    count_by_class,
    summarize_extra_columns,
)
from carstrata.plans.repair import repair_silver
from carstrata.session import settings
from carstrata.sources.bronze import (
    BRONZE_FEED_TABLE_NAME,
    BRONZE_SPECS_TABLE_NAME,
    BronzeSource,
    load_specs,
)
from carstrata.sources.datasets import DATASET_TABLES
from carstrata.storage.retention import find_superseded_folders
from carstrata.storage.silver import SILVER_TABLE_NAME, SilverStore
from carstrata.streaming.ingest import FeedIngest
from carstrata.streaming.silver import SilverJob
from tests.builders import (
    CSV_HEADER,
    ELECTRIC,
    Inbox,
    at,
    make_df,
    record,
    collect_sorted,
    spec,
    make_specs_df,
    fail_after_first_batch,
    write_lines,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_feed_line(vehicle_id, **overrides):
    return {"id": vehicle_id, "marca": "Alba", "modello": "Uno"} | overrides


def read_catalog_table(warehouse, table_name):
    """Read a table through the Spark catalog, as a SQL user would."""
    return warehouse.spark.table(f"{warehouse.database}.{table_name}")


def read_power_classes(warehouse):
    columns = ("classe_potenza", "n_veicoli", "potenza_media_cv")
    stored_rows = collect_sorted(
        GoldLayer(warehouse).read(GOLD_BY_POWER_CLASS), *columns
    )
    assert (
        collect_sorted(
            read_catalog_table(warehouse, GOLD_BY_POWER_CLASS.name), *columns
        )
        == stored_rows
    )
    return stored_rows


@pytest.fixture
def inputs(tmp_path):
    feed_dir = tmp_path / "feed"
    specs_path = tmp_path / "specs.csv"
    write_lines(
        feed_dir / "a.json",
        make_feed_line(1),
        make_feed_line(2, **ELECTRIC, emissioni_co2_gkm=0),
        make_feed_line(None),
        "cut off {",
    )
    write_lines(specs_path, CSV_HEADER, "1,Alba,Uno,90,180,20000")
    return feed_dir, specs_path


def test_update_recovers_from_failure_and_only_full_refresh_rewrites_rows(
    spark, warehouse, inputs
):
    feed_dir, specs_path = inputs
    pipeline = Medallion(warehouse, str(feed_dir), str(specs_path))
    assert pipeline.update().n_processed == 4
    assert read_power_classes(warehouse) == [("Lenta", 1, 90.0), ("Veloce", 1, None)]
    for table_name in (
        BRONZE_FEED_TABLE_NAME,
        BRONZE_SPECS_TABLE_NAME,
        SILVER_TABLE_NAME,
        *(gold_spec.name for gold_spec in GOLD_TABLE_SPECS),
    ):
        assert spark.catalog.getTable(f"{warehouse.database}.{table_name}").description
    assert [
        tuple(read_catalog_table(warehouse, gold_spec.name).columns)
        for gold_spec in GOLD_TABLE_SPECS
    ] == [gold_spec.columns for gold_spec in GOLD_TABLE_SPECS]

    write_lines(
        specs_path, CSV_HEADER, "1,Alba,Uno,95,180,20000", "2,Alba,Uno,150,200,30000"
    )
    write_lines(
        feed_dir / "b.json",
        make_feed_line(1, classe_euro="6e", write_no="x"),
        make_feed_line(3, marca=None),
    )
    fail_after_first_batch(lambda fail: pipeline.update(after_silver_batch=fail))
    assert read_power_classes(warehouse) == [("Lenta", 1, 90.0), ("Veloce", 1, None)]
    Medallion(warehouse, str(feed_dir), str(specs_path)).update()
    assert read_power_classes(warehouse) == [("Lenta", 2, 92.5), ("Veloce", 1, None)]
    assert collect_sorted(
        read_catalog_table(warehouse, SILVER_TABLE_NAME),
        "id",
        "classe_euro",
        "has_specs",
    ) == [
        (1, None, True),
        (1, "6e", True),
        (2, None, False),
    ]
    assert collect_sorted(
        read_catalog_table(warehouse, f"{SILVER_TABLE_NAME}_metrics"),
        "batch_id",
        "rule_name",
        "n_read",
        "n_failed",
        "n_kept",
    ) == [
        (0, "id_valido", 4, 2, 2),
        (0, "marca valida", 4, 1, 2),
        (1, "id_valido", 2, 0, 1),
        (1, "marca valida", 2, 1, 1),
    ]

    assert pipeline.update(full_refresh=True).n_processed == 0
    assert read_power_classes(warehouse) == [("Lenta", 2, 95.0), ("Media", 1, 150.0)]
    assert collect_sorted(
        read_catalog_table(warehouse, f"{SILVER_TABLE_NAME}_metrics"),
        "batch_id",
        "n_checked",
    ) == [(0, 6), (0, 6)]
    assert collect_sorted(pipeline.table_sizes()) == [
        ("bronze_consumi", 6, None),
        ("bronze_specifiche", 2, None),
        ("gold_per_alimentazione", 2, 3),
        ("gold_per_classe_potenza", 2, 3),
        ("gold_per_marca", 1, 3),
        ("silver_veicoli", 3, None),
    ]
    assert "generation-0000000000" in {
        folder.name for folder in find_superseded_folders(warehouse)
    }


def test_running_job_picks_up_new_files_and_catalogue_and_can_resume(warehouse, inputs):
    feed_dir, specs_path = inputs
    pipeline = Medallion(warehouse, str(feed_dir), str(specs_path))
    with pipeline.start(poll_seconds=0.1) as running_job:
        running_job.catch_up()
        write_lines(specs_path, CSV_HEADER, "1,Alba,Uno,150,180,20000")
        pipeline.load_specs_if_changed()
        pipeline.load_specs_if_changed()
        write_lines(feed_dir / "b.json", make_feed_line(1))
        running_job.catch_up()
        assert running_job.is_healthy()
        assert read_power_classes(warehouse) == [
            ("Lenta", 1, 90.0),
            ("Media", 1, 150.0),
            ("Veloce", 1, None),
        ]
    assert not running_job.is_healthy()
    assert len((warehouse.root / BRONZE_SPECS_TABLE_NAME).children("version-*")) == 2

    write_lines(feed_dir / "c.json", make_feed_line(1))
    assert pipeline.update().n_processed == 1
    assert collect_sorted(
        count_by_class(read_catalog_table(warehouse, SILVER_TABLE_NAME))
    ) == [
        ("Elettrico", "Veloce", True, 1),
        ("Termico", "Lenta", False, 1),
        ("Termico", "Media", False, 2),
    ]


def test_supports_power_from_feed_and_custom_rules(warehouse, tmp_path):
    write_lines(
        tmp_path / "feed" / "a.json",
        make_feed_line(1, potenza_cv=150),
        make_feed_line(2, potenza_cv=-1),
    )
    write_lines(
        tmp_path / "specs.csv",
        "id,marca,modello,prezzo_base_eur,posti",
        "1,Alba,Uno,20000,5",
    )
    rules = [*SILVER_RULES, Rule("potenza_valida", "potenza_cv > 0")]
    Medallion(
        warehouse, str(tmp_path / "feed"), str(tmp_path / "specs.csv"), rules
    ).update()
    silver_df = read_catalog_table(warehouse, SILVER_TABLE_NAME)
    assert collect_sorted(
        silver_df, "id", "classe_potenza", "prezzo_base_eur", "posti"
    ) == [(1, "Media", 20000, "5")]


def test_power_falls_back_to_feed_when_missing_from_catalogue(warehouse, inputs):
    feed_dir, specs_path = inputs
    write_lines(
        feed_dir / "b.json",
        make_feed_line(1, potenza_cv=300),
        make_feed_line(3, potenza_cv=150),
    )
    Medallion(warehouse, str(feed_dir), str(specs_path)).update()
    assert collect_sorted(
        read_catalog_table(warehouse, SILVER_TABLE_NAME), "id", "potenza_cv"
    ) == [(1, 90), (1, 90), (2, None), (3, 150)]


@pytest.mark.parametrize("name", ["motorizzazione", "Classe_Euro", "classe_potenza"])
def test_rejects_catalogue_column_that_collides_with_feed_or_silver(
    warehouse, inputs, name
):
    feed_dir, specs_path = inputs
    write_lines(feed_dir / "b.json", make_feed_line(1, classe_euro="6e"))
    write_lines(specs_path, f"{CSV_HEADER},{name}", "1,Alba,Uno,90,180,20000,x")
    with pytest.raises(ValueError, match=f"{name} clash"):
        Medallion(warehouse, str(feed_dir), str(specs_path)).update()


def test_inferred_types_propagate_to_silver_and_widening_requires_full_refresh(
    warehouse, inputs
):
    feed_dir, specs_path = inputs
    pipeline = Medallion(warehouse, str(feed_dir), str(specs_path), infer_types=True)

    def update_with_seats(file_number, seats, **options):
        write_lines(feed_dir / f"{file_number}.json", make_feed_line(1))
        write_lines(
            specs_path, f"n. posti,{CSV_HEADER}", f"{seats},1,Alba,Uno,90,180,20000"
        )
        pipeline.update(**options)
        return collect_sorted(summarize_extra_columns(SilverStore(warehouse).rows))

    assert update_with_seats(1, "4.5") == [("n. posti", "double", 2, 1, 9.0)]
    assert update_with_seats(2, "5") == [("n. posti", "double", 3, 1, 14.0)]
    with pytest.raises(ValueError, match="run a full refresh"):
        update_with_seats(3, "n/d")
    assert update_with_seats(3, "n/d", full_refresh=True) == [
        ("n. posti", "string", 4, 1, None)
    ]

    write_lines(specs_path, f"n. posti,{CSV_HEADER}", "2,2,Alba,Uno,90,180,20000")
    repair_silver(
        SilverStore(warehouse).rows,
        load_specs(warehouse, str(specs_path), infer_types=True),
    )
    assert collect_sorted(summarize_extra_columns(SilverStore(warehouse).rows)) == [
        ("n. posti", "string", 5, 0, None)
    ]


def test_files_listed_per_update_stay_constant_as_tables_grow(spark, warehouse, inputs):
    feed_dir, specs_path = inputs
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    file_counts = []
    ingest = FeedIngest.into(warehouse, BRONZE_FEED_TABLE_NAME, str(feed_dir))
    specs_df = load_specs(warehouse, str(specs_path))
    pipeline = SilverGoldPipeline(
        warehouse, BronzeSource(ingest.table), lambda: specs_df
    )
    for file_number in range(4):
        write_lines(feed_dir / f"{file_number}.json", make_feed_line(1))
        ingest.drain()
        count_before = files_discovered.getCount()
        ingest.register()
        pipeline.update()
        file_counts.append(files_discovered.getCount() - count_before)
        assert (
            read_catalog_table(warehouse, SILVER_TABLE_NAME).count() == 3 + file_number
        )
    assert file_counts[-2] == file_counts[-1] > 0


def test_gold_merges_each_batch_once_without_rereading_earlier_batches(
    spark, warehouse, tmp_path
):
    inbox = Inbox(spark, tmp_path / "inbox")
    specs_df = make_specs_df(spark, [spec(1, 90.1), spec(2, 90.2)])
    pipeline = SilverGoldPipeline(warehouse, inbox.stream, lambda: specs_df)
    inbox.deliver(record(None))
    pipeline.update_batch_by_batch()
    assert (
        read_power_classes(warehouse)
        == collect_sorted(read_catalog_table(warehouse, SILVER_TABLE_NAME))
        == []
    )

    inbox.deliver(record(1))
    fail_after_first_batch(pipeline.silver.drain)
    pipeline.gold.refresh(pipeline.silver.table)
    # Corrupt the existing silver files so that any attempt to reread them fails.
    for file in tmp_path.glob(f"*/{SILVER_TABLE_NAME}/*/rows/*/*/*.parquet"):
        file.write_text("spoilt")
    inbox.deliver(record(2))
    pipeline.update_batch_by_batch()
    assert read_power_classes(warehouse) == [("Lenta", 2, 90.2)]


@pytest.mark.parametrize(
    "join_settings", [{}, NO_BROADCAST_CONF], ids=["small catalogue", "large catalogue"]
)
def test_records_join_catalogue_edition_as_of_arrival_time(
    spark, warehouse, tmp_path, join_settings
):
    february = at("2025-02-01")
    june = at("2025-06-01")
    editions = [
        spec(1, 90) | {"published_at": february},
        spec(2, 90) | {"published_at": february},
    ]
    inbox = Inbox(spark, tmp_path / "inbox")
    enrich = edition_in_force(
        lambda: make_df(spark, DATASET_TABLES["spec_editions"], editions)
    )
    job = SilverJob(inbox.stream, enrich, SilverStore(warehouse))
    with settings(spark, join_settings):
        inbox.deliver(
            record(1, arrived_at=at("2025-01-31")), record(1, arrived_at=february)
        )
        job.drain()
        editions.append(spec(1, 150) | {"published_at": june})
        inbox.deliver(
            record(1, arrived_at=june),
            record(2, arrived_at=june),
            record(None, arrived_at=june),
        )
        job.drain()
    assert collect_sorted(job.table.read(), "id", "edition_at", "potenza_cv") == [
        (1, None, None),
        (1, february, 90),
        (1, june, 150),
        (2, june, None),
    ]
    assert collect_sorted(job.rule_totals()) == [
        ("id_valido", 5, 4, 1, 1, 4),
        ("marca valida", 5, 5, 0, 1, 4),
    ]
    assert collect_sorted(
        job.metrics.read().filter("rows_per_second > 0"), "n_read"
    ) == [(2,), (2,), (3,), (3,)]


@pytest.mark.parametrize(("n_records", "n_specs"), [(0, 3), (3, 0), (3000, 3)])
def test_counts_are_correct_when_shuffle_join_stage_is_empty(
    spark, warehouse, tmp_path, n_records, n_specs
):
    inbox = Inbox(spark, tmp_path / "inbox")
    specs_df = make_specs_df(spark, map(spec, range(n_specs)))
    inbox.deliver(*map(record, range(n_records)))
    pipeline = SilverGoldPipeline(warehouse, inbox.stream, lambda: specs_df)
    with settings(spark, NO_BROADCAST_CONF):
        pipeline.update()
    assert (
        collect_sorted(pipeline.silver.metrics.read(), "n_read", "n_kept")
        == [(n_records, n_records)] * 2
    )
    assert sum(n_rows for _, n_rows, _ in read_power_classes(warehouse)) == n_records


def test_repair_replaces_only_rows_without_specs(spark, warehouse, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox")
    old_specs_df = make_specs_df(spark, [spec(1, None)])
    pipeline = SilverGoldPipeline(warehouse, inbox.stream, lambda: old_specs_df)
    inbox.deliver(record(1), record(2), record(3))
    pipeline.update()
    silver_table = pipeline.silver.table
    new_specs_df = make_specs_df(spark, [spec(1, 50), spec(2, 90), spec(2, 150)])
    columns = ("id", "classe_potenza", "repaired")

    failing_specs_df = new_specs_df.selectExpr(
        "* EXCEPT (potenza_cv)", "double(raise_error('disk full')) AS potenza_cv"
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        repair_silver(silver_table, failing_specs_df)
    assert collect_sorted(silver_table.read(), *columns) == [
        (1, "Veloce", False),
        (2, "Veloce", False),
        (3, "Veloce", False),
    ]

    expected_rows = [
        (1, "Veloce", False),
        (2, "Lenta", True),
        (2, "Media", True),
        (3, "Veloce", False),
    ]
    for _ in range(2):
        repair_silver(silver_table, new_specs_df)
        assert (
            collect_sorted(silver_table.read(), *columns)
            == collect_sorted(
                read_catalog_table(warehouse, SILVER_TABLE_NAME), *columns
            )
            == expected_rows
        )
    assert len(silver_table.superseded()) == 2

    inbox.deliver(record(4))
    pipeline.update()
    assert read_power_classes(warehouse) == [
        ("Lenta", 1, 90.0),
        ("Media", 1, 150.0),
        ("Veloce", 3, None),
    ]
