"""Tests for the streaming jobs that consume bronze records.

Each job is interrupted between writing a batch and committing its checkpoint.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from carstrata.operators.ordering import _RangePartitioner, with_previous
from carstrata.session import TUNING_CONF, get_missing_tuning_conf
from carstrata.storage.warehouse import Warehouse
from carstrata.streaming import flips
from carstrata.streaming.daily import DailyFuelJob
from carstrata.streaming.flips import FuelFlipJob
from carstrata.streaming.latest import LatestReportJob
from carstrata.streaming.quarantine import QuarantineJob
from carstrata.streaming.resends import DropResendsJob
from tests.builders import (
    ELECTRIC,
    HYBRID,
    PETROL,
    Inbox,
    at,
    record,
    collect_sorted,
    fail_after_first_batch,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


def run_with_restart(make_job, inbox, first_batch, second_batch):
    """Fail the job before it commits the first batch, then restart it to process both batches."""
    inbox.deliver(*first_batch)
    fail_after_first_batch(make_job().drain)
    inbox.deliver(*second_batch)
    job = make_job()
    job.drain()
    return job


def test_quarantine_stores_each_invalid_record_with_its_failed_rules(inbox, warehouse):
    first_batch = [record(None), record(None), record(1, marca="")]
    second_batch = [record(None, marca=None), record(2, marca=None)]
    job = run_with_restart(
        lambda: QuarantineJob(inbox.stream, warehouse), inbox, first_batch, second_batch
    )
    assert collect_sorted(job.table.read(), "id", "failed_rules") == [
        (None, "id_valido"),
        (None, "id_valido"),
        (None, "id_valido,marca valida"),
        (2, "marca valida"),
    ]


def test_out_of_order_report_does_not_overwrite_newer_report(inbox, warehouse):
    old_ts = at("2025-01-01")
    new_ts = at("2025-02-01")
    first_batch = [
        record(1, sent_at=new_ts, modello="kept"),
        record(2, sent_at=old_ts),
        record(3, sent_at=old_ts, modello="kept"),
    ]
    second_batch = [
        record(1, sent_at=old_ts),
        record(2, sent_at=old_ts, modello=None),
        record(3, sent_at=None),
        record(3, sent_at=new_ts, marca=None),
        record(4, modello="new"),
    ]
    job = run_with_restart(
        lambda: LatestReportJob(inbox.stream, warehouse),
        inbox,
        first_batch,
        second_batch,
    )
    assert collect_sorted(job.table.read(), "id", "modello") == [
        (1, "kept"),
        (2, None),
        (3, "kept"),
        (4, "new"),
    ]


def test_deduplication_drops_arbitrarily_late_duplicates_and_keeps_corrections(
    inbox, warehouse
):
    report = record(1, sent_at=at("2025-01-01"), autonomia_km=700.0)
    first_batch = [report, report, record(None, marca=None)]
    second_batch = [
        report | {"arrived_at": at("2035-01-01")},
        report | {"autonomia_km": 710.0},
        record(None, marca=None),
    ]
    job = run_with_restart(
        lambda: DropResendsJob(inbox.stream, warehouse, expected_reports=9),
        inbox,
        first_batch,
        second_batch,
    )
    inbox.deliver(*second_batch)
    job.drain()
    assert collect_sorted(job.table.read(), "id", "autonomia_km") == [
        (None, None),
        (1, 700),
        (1, 710),
    ]
    assert warehouse.spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert get_missing_tuning_conf(warehouse.spark) == TUNING_CONF


def test_deduplication_state_is_keyed_by_digest_that_distinguishes_nulls_and_timestamps(
    spark, inbox
):
    timestamp = at("2025-01-01")
    inbox.deliver(
        record(1, motorizzazione="long " * 5000),
        *(
            record(2, **{column: 1.0})
            for column in ("autonomia_km", "emissioni_co2_gkm")
        ),
        *(
            record(3, marca=make, modello=model)
            for make, model in [(None, "x"), ("x", None), ("", "x")]
        ),
        *(record(4, sent_at=timestamp.replace(microsecond=n)) for n in (1, 2)),
        *(record(5, emissioni_co2_gkm=zero) for zero in (0.0, -0.0)),
    )
    job = DropResendsJob(inbox.stream, Warehouse.scratch(spark))
    job.drain()
    assert collect_sorted(job.table.read().groupBy("id").count()) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 2),
        (5, 1),
    ]
    state_df = spark.read.format("statestore").load(job.progress.path)
    assert state_df.schema["key"].dataType.names == ["digest"]
    assert collect_sorted(state_df.select(F.length("key.digest"))) == [(32,)] * 9


def test_running_job_does_not_modify_caller_session_conf(spark, inbox, warehouse):
    inbox.deliver(record(1, sent_at=at("2025-01-01")))
    conf_snapshots = []
    DailyFuelJob(inbox.stream, warehouse).drain(
        lambda batch_id: conf_snapshots.append(spark.conf.getAll)
    )
    assert conf_snapshots == [spark.conf.getAll]


def test_late_records_update_only_their_own_daily_aggregate(inbox, warehouse):
    def make_report(sent_at, co2):
        return record(
            1,
            sent_at=sent_at and at(sent_at),
            arrived_at=at("2025-03-02T12:00"),
            emissioni_co2_gkm=co2,
        )

    first_batch = [
        make_report("2025-03-01T12:00", 100.0),
        make_report("2025-03-05", None),
        make_report(None, 5.0),
    ]
    second_batch = [make_report("2025-03-01T11:59:59.999999", 0.0)]
    job = run_with_restart(
        lambda: DailyFuelJob(inbox.stream, warehouse), inbox, first_batch, second_batch
    )
    assert collect_sorted(job.table.read()) == [
        (date(2025, 3, 1), "Termico", 2, 1, 1, 50.0),
        (date(2025, 3, 5), "Termico", 1, 0, 0, None),
    ]
    assert warehouse.spark.read.parquet(job.table.last_write().folder.path).count() == 1


def test_fuel_type_changes_are_detected_within_and_across_batches(inbox, warehouse):
    march, april = at("2025-03-01"), at("2025-04-01")
    duplicate = record(1, line_no=9, **HYBRID)
    first_batch = [record(1, **PETROL), duplicate, duplicate, record(2, **ELECTRIC)]
    second_batch = [
        record(1, arrived_at=april, **HYBRID),
        record(2, arrived_at=april),
        record(3, arrived_at=april),
    ]
    job = run_with_restart(
        lambda: FuelFlipJob(inbox.stream, warehouse), inbox, first_batch, second_batch
    )
    assert collect_sorted(job.table.read()) == [
        ("1.json", 9, 1, march, march, "Termico", "Ibrido"),
        ("2.json", 2, 2, april, march, "Elettrico", "Termico"),
    ]


def test_failure_between_alert_write_and_state_upsert_does_not_duplicate_alerts(
    inbox, warehouse, monkeypatch
):
    inbox.deliver(record(1, **PETROL), record(1, **HYBRID))
    failing_job = FuelFlipJob(inbox.stream, warehouse)

    def drain_with_failing_upsert(fail):
        monkeypatch.setattr(
            failing_job.last_types, "upsert", lambda df, batch_id: fail(batch_id)
        )
        failing_job.drain()

    fail_after_first_batch(drain_with_failing_upsert)
    inbox.deliver(record(1, **PETROL))
    job = FuelFlipJob(inbox.stream, warehouse)
    job.drain()
    assert collect_sorted(job.table.read(), "file_path", "new_type") == [
        ("1.json", "Ibrido"),
        ("2.json", "Termico"),
    ]


def test_window_input_excludes_state_for_vehicles_not_in_batch(
    spark, inbox, warehouse, monkeypatch
):
    job = FuelFlipJob(inbox.stream, warehouse)
    range_sizes = []
    inbox.deliver(*(record(vehicle_id, **PETROL) for vehicle_id in range(20_000)))
    job.drain()

    def capture_range_sizes(df, order, columns, sample_from):
        partitioner = _RangePartitioner(sample_from, order, sample_from.count())
        range_sizes.extend(
            row["count"]
            for row in partitioner.locate(df).groupBy("_range").count().collect()
        )
        return with_previous(df, order, columns, sample_from)

    monkeypatch.setattr(flips, "with_previous", capture_range_sizes)
    inbox.deliver(
        *(
            record(vehicle_id, arrived_at=at("2025-04-01"), **HYBRID)
            for vehicle_id in range(19_999, 24_000)
        )
    )
    job.drain()
    assert sum(range_sizes) == 4002
    assert max(range_sizes) < 3 * sum(range_sizes) / len(range_sizes)
    assert collect_sorted(job.table.read(), "id", "previous_type", "new_type") == [
        (19_999, "Termico", "Ibrido")
    ]
