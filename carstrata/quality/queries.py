"""Data quality reports on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from carstrata.catalogue.editions import get_latest_edition
from carstrata.operators.rules import SILVER_RULES, Rule
from carstrata.quality import delivery, figures, landing, matching, records, validation
from carstrata.sources.datasets import read_table, read_records_and_specs
from carstrata.storage.warehouse import Warehouse

__all__ = [
    "classification_conflicts",
    "feed_broken_lines",
    "feed_column_profile",
    "feed_corrections",
    "feed_faulty_files",
    "feed_late_arrivals",
    "feed_rescued_values",
    "feed_schema_discovery",
    "fuel_type_consensus",
    "landing_daily_volume",
    "layer_reconciliation",
    "make_spelling_variants",
    "measure_decimal_slips",
    "measure_gap_fill",
    "measure_monthly_drift",
    "measure_outliers",
    "quarantine_key_recovery",
    "rule_failures_daily",
    "rule_set_trial",
    "spec_key_conflicts",
    "spec_match_audit",
    "spec_swap_preview",
    "specs_never_reported",
]

PROPOSED_RULES = (
    *SILVER_RULES,
    Rule("co2_valida", "emissioni_co2_gkm >= 0"),
    Rule("potenza_valida", "potenza_cv > 0"),
)


def feed_schema_discovery(spark: SparkSession, dataset: str) -> DataFrame:
    """Discover the JSON feed's keys, their value types, and when each was first seen."""
    return landing.discover_schema(
        read_table(spark, dataset, "feed_lines"), Warehouse.scratch(spark)
    )


def feed_broken_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Find malformed lines so that their senders can fix them."""
    return landing.find_malformed_lines(read_table(spark, dataset, "feed_lines"))


def feed_rescued_values(spark: SparkSession, dataset: str) -> DataFrame:
    """List values that fail to cast, each of which can drop a record or change its fuel type."""
    return landing.find_cast_failures(read_table(spark, dataset, "feed_lines"))


def landing_daily_volume(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the landing folder's files, records and bytes per day, including days with no data."""
    return landing.compute_daily_volume(read_table(spark, dataset, "feed_lines"))


def feed_column_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile each column of the landed records."""
    return records.profile_columns(read_table(spark, dataset, "feed_records"))


def rule_failures_daily(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each day's drop rate with the previous week's, to detect a faulty sender."""
    return validation.compute_daily_failure_rates(
        read_table(spark, dataset, "feed_records")
    )


def feed_faulty_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Find files with significantly more validation failures than expected, so that they can be resent."""
    return validation.find_anomalous_files(read_table(spark, dataset, "feed_records"))


def rule_set_trial(
    spark: SparkSession, dataset: str, rules: tuple[Rule, ...] = PROPOSED_RULES
) -> DataFrame:
    """Dry-run proposed rules, counting the joined rows that each combination of them would drop."""
    return validation.count_failure_combinations(
        *read_records_and_specs(spark, dataset), rules
    )


def measure_outliers(spark: SparkSession, dataset: str) -> DataFrame:
    """Find measure values that are outliers for their fuel type and distort the gold means."""
    return figures.find_outliers(read_table(spark, dataset, "feed_records"))


def measure_gap_fill(spark: SparkSession, dataset: str) -> DataFrame:
    """Forward-fill missing measures with the vehicle's last known values."""
    return figures.forward_fill_measures(read_table(spark, dataset, "feed_records"))


def measure_decimal_slips(spark: SparkSession, dataset: str) -> DataFrame:
    """Find and correct misplaced decimal points by comparing values with the same vehicle's other reports."""
    return figures.find_decimal_shifts(read_table(spark, dataset, "feed_records"))


def measure_monthly_drift(spark: SparkSession, dataset: str) -> DataFrame:
    """Show the months in which a measure's distribution drifts from its baseline, e.g. after a unit change."""
    return figures.compute_monthly_drift(read_table(spark, dataset, "feed_records"))


def make_spelling_variants(spark: SparkSession, dataset: str) -> DataFrame:
    """Map spelling variants that split a make across several gold rows to its most frequent spelling."""
    return records.find_spelling_variants(read_table(spark, dataset, "feed_records"))


def fuel_type_consensus(spark: SparkSession, dataset: str) -> DataFrame:
    """Resolve conflicting fuel types among a vehicle's records by majority vote."""
    return records.resolve_fuel_type_conflicts(
        read_table(spark, dataset, "feed_records")
    )


def feed_late_arrivals(spark: SparkSession, dataset: str) -> DataFrame:
    """Show how many records each lateness threshold would drop per month, to help choose a watermark or cutoff date."""
    return delivery.compute_late_arrival_rates(
        read_table(spark, dataset, "feed_records")
    )


def feed_corrections(spark: SparkSession, dataset: str) -> DataFrame:
    """List reports that senders later corrected. Silver and gold still count every version."""
    return delivery.find_corrected_reports(read_table(spark, dataset, "feed_records"))


def quarantine_key_recovery(spark: SparkSession, dataset: str) -> DataFrame:
    """Recover dropped records by filling in their missing id or make from the catalogue."""
    return matching.recover_missing_keys(*read_records_and_specs(spark, dataset))


def spec_match_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarize, per make, why valid records fail to match the catalogue."""
    return matching.summarize_match_outcomes(*read_records_and_specs(spark, dataset))


def spec_key_conflicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find duplicate catalogue keys and count the extra silver rows that they cause."""
    return matching.find_duplicate_spec_keys(*read_records_and_specs(spark, dataset))


def specs_never_reported(spark: SparkSession, dataset: str) -> DataFrame:
    """List catalogue entries that match no record and therefore never reach a gold table."""
    return matching.find_unmatched_specs(*read_records_and_specs(spark, dataset))


def spec_swap_preview(spark: SparkSession, dataset: str) -> DataFrame:
    """Preview how the latest edition would move records between power classes, before a costly full refresh."""
    latest_specs = get_latest_edition(read_table(spark, dataset, "spec_editions"))
    return matching.count_class_transitions(
        *read_records_and_specs(spark, dataset), latest_specs
    )


def layer_reconciliation(spark: SparkSession, dataset: str) -> DataFrame:
    """Reconcile the raw fuel analysis with the gold one."""
    return matching.reconcile_row_counts(*read_records_and_specs(spark, dataset))


def classification_conflicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Count, per make, silver rows whose classes contradict their other values or derive from a null."""
    return matching.count_class_conflicts(*read_records_and_specs(spark, dataset))
