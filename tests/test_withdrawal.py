"""Tests for withdrawing ingested source files. The corrupt records are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from carstrata.plans import withdrawal
from carstrata.plans.gold import GoldLayer
from carstrata.plans.medallion import Medallion, SilverGoldPipeline
from carstrata.plans.withdrawal import withdraw_files
from carstrata.session import settings
from carstrata.sources.bronze import (
    BRONZE_FEED_TABLE_NAME,
    BronzeSource,
    get_feed_table,
    get_specs_table,
)
from carstrata.sources.files import to_file_url
from carstrata.storage.silver import SilverStore
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming.quarantine import QuarantineJob
from tests.builders import (
    CSV_HEADER,
    make_df,
    record,
    make_records_df,
    collect_sorted,
    spec,
    make_specs_df,
    write_lines,
)


def make_feed_line(vehicle_id, make="Alba"):
    return {"id": vehicle_id, "marca": make, "modello": "Uno"}


def collect_layer_contents(warehouse):
    """Collect the user-visible contents of bronze, silver, the silver metrics and gold."""
    layer_dfs = [
        warehouse.spark.table(f"{warehouse.database}.{name}")
        for name in ("bronze_consumi", "silver_veicoli")
    ]
    metrics_df = (
        SilverStore(warehouse)
        .metrics.read()
        .drop("batch_id", "duration_seconds", "rows_per_second")
    )
    layer_rows = [collect_sorted(df, "id", "marca") for df in layer_dfs]
    return (
        *layer_rows,
        collect_sorted(metrics_df.groupBy("rule_name").sum()),
        collect_sorted(GoldLayer(warehouse).stacked()),
    )


def test_retry_of_interrupted_withdrawal_matches_run_without_withdrawn_files(
    spark, warehouse, tmp_path, monkeypatch
):
    catalogue_path = tmp_path / "specs.csv"
    feed_dir = tmp_path / "feed"
    clean_feed_dir = tmp_path / "clean"
    write_lines(
        catalogue_path,
        CSV_HEADER,
        "1,Alba,Uno,90,180,20000",
        "1,Alba,Uno,150,180,30000",
    )
    for folder in (feed_dir, clean_feed_dir):
        write_lines(
            folder / "good.json",
            make_feed_line(1),
            make_feed_line(2),
            make_feed_line(None),
        )
    write_lines(
        feed_dir / "bad.json",
        make_feed_line(1),
        make_feed_line(5, "Borea"),
        make_feed_line(None),
        make_feed_line(None, None),
        "cut off {",
    )
    pipeline = Medallion(warehouse, str(feed_dir), str(catalogue_path))
    pipeline.update()
    quarantine_job = QuarantineJob(pipeline.ingest.table.record_stream(), warehouse)
    quarantine_job.drain()
    write_lines(
        feed_dir / "only in bronze.json", make_feed_line(1), make_feed_line(None)
    )
    pipeline.ingest.run()

    paths = [
        to_file_url(spark, str(feed_dir / name))
        for name in ("bad.json", "only in bronze.json", "unknown.json")
    ]
    files_df = make_df(spark, {"file_path": "string"}, zip(paths))
    original_swap = withdrawal._swap

    def swap_and_fail(stored, part):
        original_swap(stored, part)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(withdrawal, "_swap", swap_and_fail)
        withdraw_files(warehouse, files_df)

    baseline = Medallion(
        Warehouse.scratch(spark), str(clean_feed_dir), str(catalogue_path)
    )
    baseline.update()
    for _ in range(2):
        withdraw_files(warehouse, files_df)
        assert collect_layer_contents(warehouse) == collect_layer_contents(
            baseline.warehouse
        )

    for folder in (feed_dir, clean_feed_dir):
        write_lines(folder / "later.json", make_feed_line(1))
    assert pipeline.update().n_total == baseline.update().n_total == 4
    assert collect_layer_contents(warehouse) == collect_layer_contents(
        baseline.warehouse
    )
    pipeline.update(full_refresh=True)
    assert collect_layer_contents(warehouse) == collect_layer_contents(
        baseline.warehouse
    )
    quarantine_job.drain()
    assert quarantine_job.table.read().count() == 4


@pytest.mark.parametrize(
    ("broadcast_limit", "is_shuffled"), [("10m", False), ("-1", True)]
)
def test_withdrawal_rewrites_whole_files_and_shuffles_only_without_broadcast(
    spark, warehouse, monkeypatch, broadcast_limit, is_shuffled
):
    bronze = get_feed_table(warehouse, BRONZE_FEED_TABLE_NAME)
    catalogue = get_specs_table(warehouse)
    records_df = make_records_df(
        spark, (record(i % 2, file_path=f"{i % 3}.json") for i in range(3000))
    )
    with settings(spark, {"parquet.block.size": "2048"}):
        bronze.backfill(records_df.repartition(2))
    catalogue.replace(make_specs_df(spark, [spec(1)]))
    SilverGoldPipeline(warehouse, BronzeSource(bronze), catalogue.read).update()
    silver = SilverStore(warehouse).rows
    plans = []
    original_write = DataFrameWriter.parquet
    expected = [
        collect_sorted(df.filter("file_path <> '0.json'"))
        for df in (bronze.records(), silver.read())
    ]
    original_files = sorted(bronze.read().inputFiles())

    def capture_plan_and_write(writer, path, **options):
        if options.get("partitionBy") == "@part":
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "16k"}
    with settings(
        spark,
        small_split_conf | {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit},
    ):
        withdraw_files(
            warehouse, make_df(spark, {"file_path": "string"}, [("0.json",)])
        )
    assert [" Exchange " in plan for plan in plans] == [is_shuffled] * 2
    assert [collect_sorted(bronze.records()), collect_sorted(silver.read())] == expected
    assert sorted(bronze.read().inputFiles())[: len(original_files)] == original_files
