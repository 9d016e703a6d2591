"""Tests for per-task input size within a batch, using synthetic records that compress poorly."""

import pytest
from pyspark.sql import functions as F

from carstrata.schemas import RECORD_TYPES, to_ddl
from carstrata.session import settings
from carstrata.sources.bronze import BRONZE_FEED_TABLE_NAME, BronzeSource, BronzeTable
from carstrata.sources.files import stream_parquet
from carstrata.storage.silver import SilverStore
from carstrata.streaming.silver import BronzeToSilver, SilverJob, current_catalogue
from tests.builders import collect_sorted, spec, make_specs_df

N_RECORDS = 48_000
N_FILES = 8
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SINGLE_CORE_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> str:
    """Write Parquet files of about 6 MB each and return their directory."""
    path = str(tmp_path_factory.mktemp("landed") / "records")
    hash_padding = F.concat(
        *(F.expr(f"sha2(concat(id, '-{salt}'), 512)") for salt in range(8))
    )
    records_df = spark.range(N_RECORDS, numPartitions=N_FILES).selectExpr(
        "id", "'Alba' AS marca", "'Uno' AS modello"
    )
    records_df.withColumn("motorizzazione", hash_padding).write.parquet(path)
    return path


def make_size_recording_enrichment(spark, partition_sizes):
    """Build an enrichment that records each cached partition's row count. Its catalogue lists one vehicle 20 times."""
    enrich = current_catalogue(lambda: make_specs_df(spark, [spec(7)] * 20))

    def enrich_and_record_sizes(batch_df):
        enriched = enrich(batch_df)
        partition_sizes.extend(
            row["count"]
            for row in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return enriched

    return enrich_and_record_sizes


@pytest.mark.parametrize(("session_split", "files_per_task"), [("128m", 2), ("8m", 1)])
def test_large_streaming_batch_is_read_in_small_partitions(
    spark, warehouse, landed, session_split, files_per_task
):
    partition_sizes = []
    with settings(spark, SINGLE_CORE_CONF | {MAX_PARTITION_BYTES_KEY: session_split}):
        record_stream = stream_parquet(spark, landed, to_ddl(RECORD_TYPES))
        job = SilverJob(
            record_stream,
            make_size_recording_enrichment(spark, partition_sizes),
            SilverStore(warehouse),
        )
        job.drain()
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == session_split
    assert max(partition_sizes) <= files_per_task * N_RECORDS / N_FILES
    assert (
        collect_sorted(job.metrics.read(), "n_read", "n_checked")
        == [(N_RECORDS, N_RECORDS + 19)] * 2
    )


def test_large_bronze_batch_is_read_in_small_partitions(spark, warehouse, landed):
    bronze = BronzeTable(warehouse.root / BRONZE_FEED_TABLE_NAME)
    partition_sizes = []
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "8m"}):
        bronze.backfill(spark.read.schema(to_ddl(RECORD_TYPES)).parquet(landed))
    job = BronzeToSilver(
        BronzeSource(bronze),
        make_size_recording_enrichment(spark, partition_sizes),
        SilverStore(warehouse),
    )
    with settings(spark, SINGLE_CORE_CONF):
        job.drain()
    assert max(partition_sizes) <= 2 * N_RECORDS / N_FILES
    assert (
        collect_sorted(job.metrics.read(), "n_read", "n_checked")
        == [(N_RECORDS, N_RECORDS + 19)] * 2
    )
