"""Delivery checks for late-arriving, duplicate and corrected reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sums
from carstrata.functions.dates import arrived_later_than, utc_month
from carstrata.operators.rules import filter_valid_rows
from carstrata.schemas import ARRIVAL_ORDER, FEED_COLUMNS
from carstrata.storage.scratch import materialize

# An hour, a day, a week, a month and a quarter.
LATENESS_THRESHOLD_HOURS = (1, 24, 168, 720, 2160)

# A report is keyed by its send timestamp and vehicle id; the other columns are its payload.
# The timestamp comes first because its high cardinality speeds up sorting.
_REPORT_KEY = ("sent_at", "id")
_PAYLOAD_COLUMNS = [name for name in FEED_COLUMNS if name not in _REPORT_KEY]


def compute_late_arrival_rates(
    records_df: DataFrame, threshold_hours: tuple[int, ...] = LATENESS_THRESHOLD_HOURS
) -> DataFrame:
    """Compute the late arrival rate of valid, timestamped records per UTC arrival month and lateness threshold.

    This is the share a job would drop if it stopped accepting records that long after they were sent.
    """
    late_counts = [
        F.struct(
            F.lit(hours).alias("waiting_hours"),
            F.count_if(arrived_later_than(timedelta(hours=hours))).alias("n_too_late"),
        )
        for hours in threshold_hours
    ]
    return (
        filter_valid_rows(records_df)
        .filter(F.isnotnull("sent_at"))
        .groupBy(utc_month("arrived_at").alias("arrival_month"))
        .agg(F.array(*late_counts).alias("counts"), F.count("*").alias("n_records"))
        .select("arrival_month", F.inline("counts"), "n_records")
        .withColumn("late_share", F.col("n_too_late") / F.col("n_records"))
    )


def find_corrected_reports(records_df: DataFrame) -> DataFrame:
    """Find valid, timestamped reports with multiple versions, listing the columns changed from first to last."""
    version = F.struct("arrival", *_PAYLOAD_COLUMNS)
    changed_cols = [
        F.when(~F.col("first")[name].eqNullSafe(F.col("last")[name]), name)
        for name in _PAYLOAD_COLUMNS
    ]
    return (
        _deduplicate_reports(
            filter_valid_rows(records_df).join(
                _find_duplicate_report_keys(records_df), list(_REPORT_KEY), "left_semi"
            )
        )
        .groupBy(*_REPORT_KEY)
        .agg(
            F.count("*").alias("n_versions"),
            *sums("n_records"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .filter(F.col("n_versions") > 1)
        .withColumns(
            {
                "corrected_at": F.col("last.arrival.arrived_at"),
                "changed_columns": F.concat_ws(",", *changed_cols),
            }
        )
        .select(
            "id",
            "sent_at",
            "n_versions",
            "n_records",
            "corrected_at",
            "changed_columns",
        )
    )


def get_latest_report_versions(records_df: DataFrame) -> DataFrame:
    """Return the latest version of each valid report. Where ``sent_at`` is null, only exact duplicates are dropped."""
    valid_df = filter_valid_rows(records_df)
    duplicate_keys_df = _find_duplicate_report_keys(records_df)
    key_cols = list(_REPORT_KEY)
    reports_df = valid_df.select(*key_cols, *_PAYLOAD_COLUMNS)
    sent_once_df = reports_df.filter(F.isnotnull("sent_at")).join(
        duplicate_keys_df, key_cols, "left_anti"
    )
    latest_df = (
        _deduplicate_reports(valid_df.join(duplicate_keys_df, key_cols, "left_semi"))
        .groupBy(*key_cols)
        .agg(F.max_by(F.struct(*_PAYLOAD_COLUMNS), "arrival").alias("content"))
        .select(*key_cols, "content.*")
    )
    return sent_once_df.union(latest_df).union(
        reports_df.filter(F.isnull("sent_at")).distinct()
    )


def _find_duplicate_report_keys(records_df: DataFrame) -> DataFrame:
    """Return the keys of timestamped reports received more than once. Only this small subset needs sorting."""
    key_counts_df = (
        filter_valid_rows(records_df)
        .filter(F.isnotnull("sent_at"))
        .groupBy(*_REPORT_KEY)
        .count()
    )
    return materialize(key_counts_df.filter("count > 1").drop("count"))


def _deduplicate_reports(records_df: DataFrame) -> DataFrame:
    """Deduplicate identical reports, keeping the earliest ``arrival`` so a resend can't override a correction."""
    first_arrival = F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival")
    return records_df.groupBy(*_REPORT_KEY, *_PAYLOAD_COLUMNS).agg(
        first_arrival, F.count("*").alias("n_records")
    )
