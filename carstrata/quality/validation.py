"""Row validation failures by day and by file, and the impact of proposed rules."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sum_if
from carstrata.functions.dates import utc_day
from carstrata.operators.joins import left_join, build_lookup_table
from carstrata.operators.rules import (
    HAS_ID,
    HAS_MAKE,
    Rule,
    passes_all_rules,
    failed_rule_names,
)
from carstrata.schemas import VEHICLE_KEY

# A file is anomalous if its dropped record count exceeds the expected count by more than this many standard deviations.
Z_SCORE_THRESHOLD = 5
# Fewer dropped records than this are too little evidence of a faulty sender, however small the file.
MIN_DROPPED_RECORDS = 5

_BASELINE_DAYS = 7


def compute_daily_failure_rates(records: DataFrame) -> DataFrame:
    """Compute silver's drop rate per UTC arrival day, alongside the rate over the previous seven days."""
    daily_counts = records.groupBy(utc_day("arrived_at").alias("day")).agg(
        *_failure_count_exprs()
    )
    is_current_day = F.col("days_later") == 0

    def drop_rate(condition: Column) -> Column:
        return F.try_divide(
            sum_if(condition, "n_dropped"), sum_if(condition, "n_records")
        )

    # Build the rolling window by exploding each day's counts over that day and the following seven.
    return (
        daily_counts.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(_BASELINE_DAYS)))
        )
        .groupBy(F.date_add("day", "days_later").alias("arrival_day"))
        .agg(
            *(
                sum_if(is_current_day, count_col).alias(count_col)
                for count_col in daily_counts.drop("day").columns
            ),
            drop_rate(is_current_day).alias("drop_rate"),
            drop_rate(~is_current_day).alias("prior_week_rate"),
        )
        .filter(F.col("n_records") > 0)
    )


def find_anomalous_files(records: DataFrame) -> DataFrame:
    """Return files whose silver drop rate is significantly above ``usual_rate``, the baseline across all files.

    ``deviations`` is the binomial z-score of the file's dropped record count.
    """
    baseline_rate = records.agg(F.avg((~passes_all_rules()).cast("int"))).scalar()
    expected_drops = F.col("n_records") * F.col("usual_rate")
    z_score = F.try_divide(
        F.col("n_dropped") - expected_drops,
        F.sqrt(expected_drops * (1 - F.col("usual_rate"))),
    )
    return (
        records.groupBy("file_path")
        .agg(F.min("arrived_at").alias("arrived_at"), *_failure_count_exprs())
        .withColumn("usual_rate", baseline_rate)
        .withColumn("deviations", z_score)
        .filter(
            (F.col("deviations") > Z_SCORE_THRESHOLD)
            & (F.col("n_dropped") >= MIN_DROPPED_RECORDS)
        )
    )


def find_files_above_drop_rate(records: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``file_path`` whose silver drop rate exceeds ``threshold``."""
    counts = records.groupBy("file_path").agg(*_failure_count_exprs())
    return counts.filter(
        counts.n_dropped * threshold.denominator
        > counts.n_records * threshold.numerator
    ).select("file_path")


def count_failure_combinations(
    records: DataFrame, specs: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count the rows that fail each combination of rules after left-joining the records to the catalogue.

    Rows labelled 'none' pass every rule. To avoid building the full join, each side is pre-aggregated
    over rows that the rules cannot distinguish.
    """
    spec_cols = [name for name in specs.columns if name not in VEHICLE_KEY]
    post_join_rules = [
        rule
        for rule in rules
        if _get_referenced_columns([*spec_cols, "has_specs"], [rule])
    ]
    flag_cols = {
        rule: f"meets_{index}"
        for index, rule in enumerate(rules)
        if rule not in post_join_rules
    }
    flagged = records.withColumns(
        {flag_col: rule.is_met() for rule, flag_col in flag_cols.items()}
    )
    feed_counts = _count_by_vehicle_key(
        flagged,
        [
            *flag_cols.values(),
            *_get_referenced_columns(records.drop(*spec_cols).columns, post_join_rules),
        ],
        "n_records",
    )
    joined = left_join(
        feed_counts,
        _count_by_vehicle_key(
            specs, _get_referenced_columns(spec_cols, post_join_rules), "n_specs"
        ),
        VEHICLE_KEY,
        "has_specs",
    )
    failed_rules = failed_rule_names(
        [Rule(rule.name, flag_cols.get(rule, rule.condition)) for rule in rules]
    )
    label = F.when(F.size("names") == 0, "none").otherwise(F.array_join("names", ","))
    return (
        joined.groupBy(failed_rules.alias("names"))
        .agg(
            F.sum(F.col("n_records") * F.coalesce("n_specs", F.lit(1))).alias("n_rows")
        )
        .select(label.alias("failed_rules"), F.size("names").alias("n_rules"), "n_rows")
    )


def _failure_count_exprs() -> list[Column]:
    return [
        F.count("*").alias("n_records"),
        F.count_if(~HAS_ID.is_met()).alias("n_failed_id"),
        F.count_if(~HAS_MAKE.is_met()).alias("n_failed_marca"),
        F.count_if(~passes_all_rules()).alias("n_dropped"),
    ]


def _get_referenced_columns(columns: Sequence[str], rules: Sequence[Rule]) -> list[str]:
    """Return the columns named in the rule conditions. Substring matching finds them all, but may include extras."""
    return [
        name
        for name in columns
        if any(name.lower() in rule.condition.lower() for rule in rules)
    ]


def _count_by_vehicle_key(
    df: DataFrame, extra_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows grouped by the vehicle key and ``extra_cols``."""
    return build_lookup_table(
        df,
        list(dict.fromkeys([*VEHICLE_KEY, *extra_cols])),
        F.count("*").alias(count_col),
    )
