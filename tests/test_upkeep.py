"""Tests for file compaction and the catalogue's SCD Type 2 history."""

from datetime import date

import pytest

from carstrata.catalogue.history import SpecHistory
from carstrata.plans.compaction import compact, summarize_months, get_monthly_table
from carstrata.sources.datasets import DATASET_TABLES
from carstrata.storage.location import Location
from carstrata.storage.tables import SnapshotTable
from tests.builders import at, make_df, record, make_records_df, collect_sorted, spec


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, tmp_path
):
    january_end = at("2025-01-31T23:59:59")
    february_start = at("2025-02-01")
    duplicate = record(1, arrived_at=january_end, line_no=1)
    february_records = [
        record(None, arrived_at=february_start),
        record(2, arrived_at=february_start, file_path="b"),
    ]
    records_df = make_records_df(spark, [duplicate, duplicate, *february_records])
    records_df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "small"))
    target = Location(spark, str(tmp_path / "monthly"))
    compact(spark.read.parquet(str(tmp_path / "small")), target)
    assert collect_sorted(
        get_monthly_table(target).read(), *records_df.columns
    ) == collect_sorted(records_df)
    assert collect_sorted(summarize_months(get_monthly_table(target).read())) == [
        (date(2025, 1, 1), 2, 1, 1, january_end, january_end, 1),
        (date(2025, 2, 1), 2, 2, 1, february_start, february_start, 1),
    ]


def test_large_partition_is_split_by_compacted_size_not_source_size(spark, tmp_path):
    columns = ("id", "TIMESTAMP '2025-03-10' AS arrived_at", "repeat('x', 99) AS text")
    source_df = spark.range(200_000, numPartitions=2).selectExpr(*columns)
    source_df.write.option("parquet.enable.dictionary", "false").parquet(
        str(tmp_path / "bloated"), compression="none"
    )
    target = Location(spark, str(tmp_path / "monthly"))
    file_bytes = 250_000
    compact(
        spark.read.parquet(str(tmp_path / "bloated")), target, file_bytes=file_bytes
    )
    file_sizes = [
        file.size()
        for file in get_monthly_table(target)
        .last_write()
        .folder.children("*/*.parquet")
    ]
    assert 1 < len(file_sizes) <= sum(file_sizes) / file_bytes
    assert get_monthly_table(target).read().selectExpr(
        "count(DISTINCT id)", "count(*)"
    ).first() == (200_000, 200_000)


def test_compaction_writes_monthly_partitions_without_sorting(
    spark, tmp_path, monkeypatch
):
    make_records_df(
        spark, [record(1), record(2, arrived_at=at("2025-04-01"))]
    ).write.parquet(str(tmp_path / "small"))
    target = Location(spark, str(tmp_path / "monthly"))
    written_dfs = []
    original_replace = SnapshotTable.replace

    def capture_and_replace(table, df):
        written_dfs.append(df)
        return original_replace(table, df)

    monkeypatch.setattr(SnapshotTable, "replace", capture_and_replace)
    compact(spark.read.parquet(str(tmp_path / "small")), target)
    assert collect_sorted(get_monthly_table(target).read(), "id") == [(1,), (2,)]
    # DataFrameWriter doesn't expose its plan, so EXPLAIN an insert into an identically partitioned table.
    (written_df,) = written_dfs
    written_df.limit(0).write.saveAsTable(
        "by_month", partitionBy="arrival_month", path=str(tmp_path / "by_month")
    )
    plan = written_df.sparkSession.sql(
        "EXPLAIN INSERT INTO by_month SELECT * FROM {rows}", rows=written_df
    ).first()[0]
    spark.sql("DROP TABLE by_month")
    assert "InsertIntoHadoopFsRelationCommand" in plan
    assert "Sort [" not in plan


def test_history_tracks_validity_periods_and_merges_each_edition_once(spark, warehouse):
    january = at("2025-01-01")
    april = at("2025-04-01")
    july = at("2025-07-01")

    def make_edition_df(published_at, *specs):
        return make_df(
            spark,
            DATASET_TABLES["spec_editions"],
            [row | {"published_at": published_at} for row in specs],
        )

    null_spec = spec(3, None, None, None)
    initial_editions_df = make_edition_df(
        january, spec(1, 90), spec(2), null_spec
    ).union(make_edition_df(april, spec(1, 80), spec(1, 95), null_spec))
    SpecHistory(warehouse).merge(initial_editions_df)
    history = SpecHistory(warehouse)
    history.merge(
        initial_editions_df.union(
            make_edition_df(july, spec(1, 95), spec(2), null_spec, spec(None))
        )
    )
    assert collect_sorted(
        history.table.read(), "id", "valid_from", "valid_to", "potenza_cv", "is_current"
    ) == [
        (1, january, april, 90, False),
        (1, april, None, 95, True),
        (2, january, april, 90, False),
        (2, july, None, 90, True),
        (3, january, None, None, True),
    ]
    with pytest.raises(ValueError, match="after a newer one"):
        history.merge(make_edition_df(at("2025-02-01"), spec(1)))
