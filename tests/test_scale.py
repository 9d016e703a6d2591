"""Tests for query plan properties that matter only at scale, using small data and lowered thresholds."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from carstrata.analytics import market
from carstrata.analytics.ranges import get_top_vehicles_by_range
from carstrata.catalogue.editions import edition_in_force
from carstrata.operators.enrich import attach_specs
from carstrata.operators.joins import left_join, build_lookup_table, skewed_left_join
from carstrata.operators.totals import compute_silver_totals
from carstrata.plans.queries import bronze_table_check
from carstrata.quality.figures import find_outliers
from carstrata.quality.queries import feed_rescued_values
from carstrata.session import settings
from carstrata.sources.datasets import read_records_and_specs
from carstrata.storage.silver import SilverStore
from carstrata.streaming.silver import SilverJob, current_catalogue
from tests.builders import Inbox, at, record, collect_sorted, spec, make_specs_df

SMALL_THRESHOLDS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
MAKE_MODEL_EXPRS = ("'Alba' AS marca", "'Uno' AS modello")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def make_skewed_feed(spark):
    """Build a feed in which a third of the records share one vehicle ID."""
    range_df = spark.range(60_000, numPartitions=8)
    return range_df.selectExpr(
        "if(id % 3 = 0, 7, id) AS id", *MAKE_MODEL_EXPRS, "xxhash64(id) AS load"
    )


def test_specs_join_splits_hot_key_when_catalogue_is_too_large_to_broadcast(spark):
    with settings(spark, SMALL_THRESHOLDS_CONF):
        joined_df = attach_specs(
            make_skewed_feed(spark),
            spark.range(60_000).selectExpr("id", *MAKE_MODEL_EXPRS),
        )
        assert "skew=true" in get_final_plan(
            joined_df.selectExpr("bit_xor(load)", "count_if(has_specs)")
        )


@pytest.mark.parametrize(
    ("left_key", "right_key"),
    [
        ("if(id % 3 = 0, 7, id)", "id"),
        ("if(id % 3 = 0, -7, id)", "id"),
        ("if(id % 3 = 0, NULL, id)", "if(id % 3 = 0, NULL, id)"),
        ("id", "if(id % 3 = 0, 7, id)"),
        ("if(id % 3 = 0, 7, id)", "if(id % 3 = 0, 8, id)"),
    ],
    ids=[
        "on the left",
        "without a partner",
        "null",
        "on the right",
        "one on each side",
    ],
)
def test_skewed_join_splits_hot_key_without_aqe_and_matches_plain_join(
    spark, left_key, right_key
):
    range_df = spark.range(900_000, numPartitions=16)
    # Rows with the hot key are exact duplicates, so a salt cannot be derived from their columns.
    left_df = range_df.selectExpr(
        f"{left_key} AS k", f"hash({left_key}) AS `left load`"
    )
    right_df = range_df.selectExpr(
        f"{right_key} AS k", f"hash({right_key}, 1) AS `right.load`"
    )

    def get_partition_stats(df):
        checksums_df = df.select(
            F.spark_partition_id().alias("task"), F.hash("*").alias("checksum")
        )
        return (
            checksums_df.groupBy("task")
            .agg(F.count("*").alias("n"), F.sum("checksum").alias("checksum"))
            .toPandas()
        )

    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        plain_stats, salted_stats = (
            get_partition_stats(join(left_df, right_df, ["k"], "matched"))
            for join in (left_join, skewed_left_join)
        )
    assert (salted_stats.n.sum(), salted_stats.checksum.sum()) == (
        plain_stats.n.sum(),
        plain_stats.checksum.sum(),
    )
    assert salted_stats.n.max() < 200_000 < 300_000 < plain_stats.n.max()


def test_skewed_join_splits_key_skewed_only_by_fan_out(spark):
    left_df, right_df = (
        spark.range(3000).selectExpr("7 AS k", f"id AS {side}") for side in ("l", "r")
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = skewed_left_join(left_df, right_df, ["k"], "matched")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000**2
    assert max(partition_sizes) < 3000**2 / 4


def test_lookup_table_join_splits_hot_key(spark):
    feed_df = make_skewed_feed(spark)
    with settings(spark, SMALL_THRESHOLDS_CONF):
        joined_df = feed_df.join(
            build_lookup_table(feed_df, ["id"], F.count("*").alias("n")), "id", "left"
        )
        assert "skew=true" in get_final_plan(
            joined_df.selectExpr("bit_xor(load)", "sum(n)")
        )


def test_small_batch_prefilters_large_catalogue_with_broadcast_semi_join(
    spark, warehouse, tmp_path
):
    inbox = Inbox(spark, tmp_path / "inbox")
    plans = []
    enrich = current_catalogue(
        lambda: make_specs_df(spark, [spec(1), *map(spec, range(100, 5000))])
    )

    def enrich_and_capture_plan(batch_df):
        joined_df = enrich(batch_df)
        plans.append(get_executed_plan(joined_df))
        return joined_df

    inbox.deliver(record(1), record(3))
    job = SilverJob(inbox.stream, enrich_and_capture_plan, SilverStore(warehouse))
    with settings(
        spark, SMALL_THRESHOLDS_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        job.drain()
    assert re.search(
        r"(?s)^AdaptiveSparkPlan.*BroadcastHashJoin [^\n]*LeftSemi", plans[0]
    )
    assert collect_sorted(job.table.read(), "id", "has_specs") == [
        (1, True),
        (3, False),
    ]


@pytest.mark.parametrize(
    ("n_records", "n_specs"),
    [(5000, 50), (20, 20_000)],
    ids=["large batch", "small batch"],
)
@pytest.mark.parametrize("enrichment", [current_catalogue, edition_in_force])
def test_batch_is_read_once_even_without_broadcast(
    spark, warehouse, tmp_path, n_records, n_specs, enrichment
):
    inbox, specs_df = Inbox(spark, tmp_path / "inbox"), make_specs_df(
        spark, map(spec, range(n_specs))
    )
    if enrichment is edition_in_force:
        specs_df = specs_df.withColumn("published_at", F.lit(at("2025-01-01")))
    inbox.deliver(*map(record, range(n_records)))
    job = SilverJob(inbox.stream, enrichment(lambda: specs_df), SilverStore(warehouse))
    with settings(spark, SMALL_THRESHOLDS_CONF), job.start(
        poll_seconds=0.1
    ) as running_job:
        running_job.catch_up()
    assert (
        sum(progress.numInputRows for progress in running_job.query.recentProgress)
        == n_records
    )
    assert job.table.read().where("has_specs").count() == min(n_records, n_specs)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_task_retry_after_write_does_not_duplicate_rows_or_metrics(
    spark, warehouse, tmp_path
):
    inbox = Inbox(spark, tmp_path / "inbox")
    specs_df = make_specs_df(spark, [spec(1)])

    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    def enrich(batch_df):
        joined_df = attach_specs(batch_df, specs_df)
        return joined_df.mapInArrow(fail_at_end_of_first_attempt, joined_df.schema)

    inbox.deliver(record(1), record(2), record(None))
    job = SilverJob(inbox.stream, enrich, SilverStore(warehouse))
    job.drain()
    assert collect_sorted(job.table.read(), "id") == [(1,), (2,)]
    assert (
        collect_sorted(job.metrics.read(), "n_read", "n_checked", "n_kept")
        == [(3, 3, 2)] * 2
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_archive):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            compute_silver_totals(
                *read_records_and_specs(spark, odd_archive), measures=["autonomia_km"]
            )
        )
    assert "PushedFilters: [IsNotNull(id), IsNotNull(marca)]" in plan
    assert (
        "ReadSchema: struct<id:bigint,marca:string,modello:string,autonomia_km:double>"
        in plan
    )


def test_ranking_and_sorting_bronze_table_use_one_shuffle(spark, odd_archive):
    shuffles = re.findall(
        r"Exchange (\w+)", get_executed_plan(bronze_table_check(spark, odd_archive))
    )
    assert shuffles == ["shufflepartitionidpassthrough"]


def test_quartiles_and_outliers_use_one_scan_each(spark, odd_archive):
    records_df = read_records_and_specs(spark, odd_archive)[0]
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    assert find_outliers(records_df.mapInArrow(count_rows, records_df.schema)).collect()
    assert n_read.value == 2 * records_df.count()


def test_each_line_is_parsed_once(spark, odd_archive):
    assert (
        get_executed_plan(feed_rescued_values(spark, odd_archive)).count(
            "from_json(StructField(pair"
        )
        == 1
    )


@pytest.mark.parametrize(
    "analysis",
    [market.cube, market.makes_by_vehicle, market.makes_cleaned, market.fuel_mix],
)
def test_analyses_avoid_single_partition_cartesian_product_and_broadcast(
    spark, odd_archive, analysis
):
    with settings(spark, SMALL_THRESHOLDS_CONF):
        plan = get_executed_plan(analysis(*read_records_and_specs(spark, odd_archive)))
    assert not re.search("SinglePartition|Cartesian|Broadcast", plan)


def test_ranking_applies_top_n_limit_before_shuffle(spark, odd_archive):
    with settings(spark, SMALL_THRESHOLDS_CONF):
        plan = get_executed_plan(
            get_top_vehicles_by_range(*read_records_and_specs(spark, odd_archive))
        )
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert not re.search("SinglePartition|Cartesian|Broadcast", plan)
