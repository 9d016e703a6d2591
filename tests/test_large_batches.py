"""Tests for joining a batch to a catalogue too large to broadcast, using synthetic rows and lowered thresholds."""

import pytest
from pyspark.sql import functions as F

from carstrata.operators import joins
from carstrata.plans.repair import repair_silver
from carstrata.schemas import RECORD_TYPES, SPEC_MEASURES, to_ddl
from carstrata.session import settings
from carstrata.sources.files import stream_parquet
from carstrata.storage.silver import SilverStore
from carstrata.streaming.silver import SilverJob, current_catalogue
from tests.builders import collect_sorted

N_RECORDS = 60_000
MAKE_MODEL_EXPRS = ("'Alba' AS marca", "'Uno' AS modello")
ONE_SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(autouse=True)
def lowered_thresholds(spark, monkeypatch):
    monkeypatch.setattr(joins, "SOURCE_BYTES_PER_PARTITION", 16_000)
    with settings(spark, ONE_SMALL_PARTITION_CONF):
        yield


def catalogue(spark, n_rows, id_expr="id"):
    return spark.range(n_rows).selectExpr(
        f"{id_expr} AS id",
        *MAKE_MODEL_EXPRS,
        *(f"90d AS {name}" for name in SPEC_MEASURES),
    )


def run_silver_batch(warehouse, base_dir, specs_df, id_expr="id"):
    """Run the silver job on one batch, returning the job and whether it cached the batch."""
    spark = warehouse.spark
    path = str(base_dir / "records")
    cached_flags = []
    spark.range(N_RECORDS, numPartitions=8).selectExpr(
        f"{id_expr} AS id", *MAKE_MODEL_EXPRS, "id AS line_no"
    ).write.parquet(path)

    def enrich(batch_df):
        joined = current_catalogue(lambda: specs_df)(batch_df)
        cached_flags.append(batch_df.is_cached)
        return joined

    job = SilverJob(
        stream_parquet(spark, path, to_ddl(RECORD_TYPES)),
        enrich,
        SilverStore(warehouse),
    )
    job.drain()
    return job, any(cached_flags)


def max_rows_per_task(df) -> int:
    """Return the largest row count per file, a proxy for task size because each task writes its own files."""
    return (
        df.select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_large_batch_is_joined_without_caching(spark, warehouse, tmp_path):
    job, was_cached = run_silver_batch(warehouse, tmp_path, catalogue(spark, 5000))
    assert not was_cached
    assert collect_sorted(job.table.read().groupBy("has_specs").count()) == [
        (False, 55_000),
        (True, 5000),
    ]
    assert (
        collect_sorted(job.metrics.read(), "n_read", "n_kept")
        == [(N_RECORDS, N_RECORDS)] * 2
    )


def test_heavily_duplicated_catalogue_key_is_salted(spark, warehouse, tmp_path):
    job, was_cached = run_silver_batch(
        warehouse, tmp_path, catalogue(spark, 5000, "if(id < 100, 7, id)")
    )
    assert was_cached
    assert job.table.read().filter("id = 7").count() == 100


def test_repair_parallelism_scales_with_data_size(spark, warehouse, tmp_path):
    job, _ = run_silver_batch(warehouse, tmp_path, catalogue(spark, 100))
    repair_silver(job.table, catalogue(spark, N_RECORDS))
    repaired_df = job.table.read().filter("repaired")
    assert repaired_df.count() == N_RECORDS - 100
    assert max_rows_per_task(repaired_df) < N_RECORDS / 5
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_rule_counts_stay_exact_when_skewed_null_keys_are_split_in_uncached_batch(
    spark, warehouse, tmp_path
):
    duplicate_specs_df = catalogue(spark, 2, "1L")
    job, was_cached = run_silver_batch(
        warehouse, tmp_path, duplicate_specs_df, "if(id % 3 = 0, NULL, id)"
    )
    assert not was_cached
    assert collect_sorted(
        job.rule_totals(), "rule_name", "n_checked", "n_failed", "n_kept"
    ) == [
        ("id_valido", 60_001, 20_000, 40_001),
        ("marca valida", 60_001, 0, 40_001),
    ]


def test_hot_key_is_split_across_tasks_in_uncached_batch(spark, warehouse, tmp_path):
    job, was_cached = run_silver_batch(
        warehouse, tmp_path, catalogue(spark, 5000), "if(id % 2 = 1, 7, id)"
    )
    hot_key_df = job.table.read().filter("id = 7 AND has_specs")
    assert hot_key_df.count() == N_RECORDS / 2
    assert max_rows_per_task(hot_key_df) <= N_RECORDS / 8
    assert not was_cached


def test_hot_key_is_split_with_thousands_of_shuffle_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    with settings(spark, {"spark.sql.shuffle.partitions": "2001"}):
        job, _ = run_silver_batch(
            warehouse, tmp_path, catalogue(spark, 5000), "if(id % 2 = 1, 7, id)"
        )
    hot_key_df = job.table.read().filter("id = 7 AND has_specs")
    assert hot_key_df.count() == N_RECORDS / 2
    assert max_rows_per_task(hot_key_df) <= N_RECORDS / 8
    assert (
        collect_sorted(job.metrics.read(), "n_read", "n_kept")
        == [(N_RECORDS, N_RECORDS)] * 2
    )
