"""Catalogue editions. Each is a full snapshot that supersedes the previous one as of its ``published_at``.

There are only a few editions a year, so their timestamps are handled as a Python list of epoch microseconds.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carstrata.operators.enrich import attach_specs
from carstrata.schemas import SPEC_MEASURES, VEHICLE_KEY
from carstrata.session import can_broadcast


def as_timestamp(micros: int) -> Column:
    """Convert epoch microseconds to a timestamp literal."""
    return F.timestamp_micros(F.lit(micros))


def get_edition_timestamps(editions: DataFrame) -> list[int]:
    """Return the distinct publication timestamps in epoch microseconds, oldest first."""
    return sorted(
        row[0]
        for row in editions.select(F.unix_micros("published_at")).distinct().collect()
    )


def filter_editions_at(editions: DataFrame, timestamps: Sequence[int]) -> DataFrame:
    """Filter to the editions published at the given timestamps. The predicate is pushed down to the scan."""
    return editions.filter(
        F.col("published_at").isin([as_timestamp(ts) for ts in timestamps])
    )


def get_latest_edition(editions: DataFrame) -> DataFrame:
    """Return the specifications from the latest edition."""
    return filter_editions_at(editions, get_edition_timestamps(editions)[-1:]).drop(
        "published_at"
    )


def edition_in_force(
    read_editions: Callable[[], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Build a silver enrichment that joins each record to the edition effective at its arrival time (``edition_at``).

    This point-in-time join is independent of processing time, so a backlog that spans a catalogue
    change is enriched as if it had been processed on time. Editions are reloaded for each batch.
    """

    def enrich(records: DataFrame) -> DataFrame:
        editions = read_editions()
        timestamps = get_edition_timestamps(editions)
        if not can_broadcast(editions):
            timestamps = _get_effective_editions(timestamps, records.persist())
        published_by_arrival = F.filter(
            _timestamp_array(timestamps),
            lambda published_at: published_at <= F.col("arrived_at"),
        )
        with_edition = records.withColumn(
            "edition_at", F.array_max(published_by_arrival)
        )
        specs = filter_editions_at(editions, timestamps).withColumnRenamed(
            "published_at", "edition_at"
        )
        return attach_specs(with_edition, specs, (*VEHICLE_KEY, "edition_at"))

    return enrich


def compute_edition_changes(editions: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed in each edition, with their old and new values."""
    return _diff_consecutive_editions(editions).filter(
        F.col("change_kind") != "unchanged"
    )


def compute_price_index(editions: DataFrame) -> DataFrame:
    """Compute a like-for-like list price index by make for each edition after the first.

    A make's mean price would also change when more expensive models are added. ``price_ratio`` is instead the
    geometric mean of new price / old price over the ``n_matched`` keys priced in both this edition and the previous
    one, or null if there are none. ``price_index`` chains the ratios from a base of 100.
    """
    log_ratio = F.ln("new_prezzo_base_eur") - F.ln("old_prezzo_base_eur")
    make_window = Window.partitionBy("marca").orderBy("published_at")
    return (
        _diff_consecutive_editions(editions)
        .groupBy("marca", "published_at")
        .agg(
            F.count(log_ratio).alias("n_matched"),
            F.count_if(log_ratio > 0).alias("n_raised"),
            F.count_if(log_ratio < 0).alias("n_cut"),
            F.avg(log_ratio).alias("step"),
        )
        .withColumn("price_ratio", F.exp("step"))
        .withColumn(
            "price_index", 100 * F.exp(F.zeroifnull(F.sum("step").over(make_window)))
        )
        .drop("step")
    )


def _diff_consecutive_editions(editions: DataFrame) -> DataFrame:
    """Diff each edition after the first against the previous one, assigning a ``change_kind`` to every key in either.

    Duplicate keys within an edition use the maximum of each measure. Every row is exploded into two,
    the new side of its own edition and the old side of the next, so a single aggregation compares
    all editions without a join.
    """
    sorted_timestamps = _timestamp_array(get_edition_timestamps(editions))
    is_new = F.col("is_new")
    edition_no = F.array_position(sorted_timestamps, F.col("published_at")).cast("int")
    compared_at = F.when(~is_new, F.get(sorted_timestamps, edition_no)).when(
        edition_no > 1, F.col("published_at")
    )
    measure_aggs = {
        f"{side}_{measure}": F.max(F.when(is_side, F.col(measure)))
        for measure in SPEC_MEASURES
        for side, is_side in (("old", ~is_new), ("new", is_new))
    }
    old_values, new_values = (
        F.array(*(measure_aggs[f"{side}_{measure}"] for measure in SPEC_MEASURES))
        for side in ("old", "new")
    )
    change_kind = (
        F.when(F.bool_and(is_new), "added")
        .when(F.bool_and(~is_new), "removed")
        .when(old_values == new_values, "unchanged")
        .otherwise("changed")
    )
    return (
        editions.dropna(subset=list(VEHICLE_KEY))
        .withColumn("is_new", F.explode(F.lit([False, True])))
        .withColumn("published_at", compared_at)
        .filter(F.isnotnull("published_at"))
        .groupBy("published_at", *VEHICLE_KEY)
        .agg(
            change_kind.alias("change_kind"),
            *(expr.alias(name) for name, expr in measure_aggs.items()),
        )
    )


def _timestamp_array(timestamps: Sequence[int]) -> Column:
    return F.array([as_timestamp(ts) for ts in timestamps]).cast("array<timestamp>")


def _get_effective_editions(timestamps: Sequence[int], records: DataFrame) -> list[int]:
    """Return the timestamps of the editions effective during the records' arrival time range; usually just one."""
    first_arrival, last_arrival = records.agg(
        F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))
    ).first()
    if first_arrival is None:
        return []
    start = max((ts for ts in timestamps if ts <= first_arrival), default=first_arrival)
    return [ts for ts in timestamps if start <= ts <= last_arrival]
