"""Row-level data quality rules. Failing rows are dropped and counted, so none are lost silently."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that rows must satisfy. A null result counts as a failure."""

    name: str
    condition: str

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a rule from a ``name=condition`` string."""
        name, _, condition = map(str.strip, text.partition("="))
        if not name or not condition:
            raise ValueError(f"{text!r} isn't of the form name=condition")
        return cls(name, condition)

    def is_met(self) -> Column:
        """Return the condition as a boolean column, treating null as false."""
        return F.expr(self.condition).eqNullSafe(True)


# Rules for the silver table. These names appear in its metrics.
HAS_ID = Rule("id_valido", "id IS NOT NULL")
HAS_MAKE = Rule("marca valida", "marca IS NOT NULL")
SILVER_RULES = (HAS_ID, HAS_MAKE)

RULE_COUNT_COLUMNS = ("n_checked", "n_passed", "n_failed", "n_dropped", "n_kept")


def passes_all_rules(rules: Sequence[Rule] = SILVER_RULES) -> Column:
    """Return a boolean column that is true for rows that pass every rule."""
    return reduce(and_, (rule.is_met() for rule in rules), F.lit(True))


def failed_rule_names(rules: Sequence[Rule] = SILVER_RULES) -> Column:
    """Return an array column with the names of the rules each row fails, in rule order."""
    return F.array_compact(
        F.array(*(F.when(~rule.is_met(), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule] = SILVER_RULES) -> DataFrame:
    """Return the rows that pass every rule, using plain filters to allow predicate pushdown."""
    for rule in rules:
        df = df.filter(rule.condition)
    return df


def filter_invalid_rows(
    df: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """Return the rows that fail any rule, with the comma-separated rule names in ``failed_rules``."""
    return df.filter(~passes_all_rules(rules)).withColumn(
        "failed_rules", F.array_join(failed_rule_names(rules), ",")
    )


def enforce_rules(
    df: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> tuple[DataFrame, Callable[[], list[dict]]]:
    """Return the valid rows and a function that reports per-rule counts once those rows have been written.

    Metrics are observed during the write, so they need no extra scan and retried tasks aren't double-counted.
    """
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("rules must have different names")
    observation = Observation()
    observed = df.observe(
        observation,
        F.count("*").alias("n_checked"),
        F.count_if(passes_all_rules(rules)).alias("n_kept"),
        F.array(*(F.count_if(rule.is_met()) for rule in rules)).alias("n_passed"),
    )

    def get_rule_counts() -> list[dict]:
        metrics = observation.get
        return [
            {
                "rule_name": rule.name,
                "n_checked": metrics["n_checked"],
                "n_passed": n_passed,
                "n_failed": metrics["n_checked"] - n_passed,
                "n_dropped": metrics["n_checked"] - metrics["n_kept"],
                "n_kept": metrics["n_kept"],
            }
            for rule, n_passed in zip(rules, metrics["n_passed"], strict=True)
        ]

    return filter_valid_rows(observed, rules), get_rule_counts
