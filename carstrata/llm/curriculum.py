"""Curriculum data mixing with source weights that change during training.

A source's *schedule* is a piecewise linear weight function with evenly spaced knots from the start to the end of
training. Its integral determines the source's target, and the integral up to a given time is the source's cumulative
*demand* in words. Each source's documents are shuffled with a seed, separately for each epoch. Inverting the demand
at a document's midpoint gives the time at which it is scheduled, and the total demand of all sources at that time is
its training position.

Sizes are word counts. Planning shuffles no text, never collects sources to the driver and splits large sources.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carstrata.llm.documents import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    text_or_empty,
)
from carstrata.operators.ordering import with_global_rank
from carstrata.session import get_shuffle_partitions
from carstrata.storage.scratch import materialize

# Decimal sums are independent of row order, so reruns give bit-identical results.
_DECIMAL_TYPE = "decimal(38, 18)"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus size, with each source capped at ``max_epochs`` epochs."""

    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget can't be negative, and max_epochs must be positive"
            )


def assign_schedules_round_robin(
    documents_df: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedule ``weights`` to each ``source`` round-robin, in code point order with nulls last."""
    sources_df = materialize(
        documents_df.select(F.col("source").cast("string")).distinct()
    )
    ranked_df = with_global_rank(
        sources_df.withColumn("is_null", F.isnull("source")), ["is_null", "source"]
    )
    schedule_array = F.array(
        [F.lit([float(weight) for weight in weights]) for weights in schedules]
    )
    return ranked_df.select(
        "source", schedule_array[(F.col("rank") - 1) % len(schedules)].alias("weights")
    )


def plan_mix(
    documents_df: DataFrame,
    schedules_df: DataFrame,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Plan how often each document is sampled and at which training positions.

    Return one row per document with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and
    ``positions``. A position is approximately the number of words that precede the document in training.

    ``schedules_df`` has a ``source`` and its ``weights``: equal-length arrays of at least two non-negative numbers.
    A source's shortfall is redistributed among the others by weight. Documents are never split, so a source misses
    its target by at most half a document.

    A null source is treated as a regular source. Sources without a schedule and texts that are null or have no words
    are never sampled. Rows are deduplicated on id, text and source, and null ids are preserved.
    """
    return (
        _assign_copy_positions(documents_df, schedules_df, settings)
        .groupBy("key", "size", "source_size", "target", "source")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
        .withColumns(
            {
                "taken": F.col("size") * F.size("positions"),
                "source": F.col("source.name"),
            }
        )
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "positions",
        )
    )


def mix_documents(
    documents_df: DataFrame,
    schedules_df: DataFrame,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return each document as many times as ``plan_mix`` samples it, sorted by position and then by id."""
    sampled_df = _assign_copy_positions(documents_df, schedules_df, settings).filter(
        F.isnotnull("position")
    )
    positions_df = materialize(sampled_df.select("key", "position"))
    n_partitions = get_shuffle_partitions(documents_df.sparkSession)
    # Equal position ranges hold equal word counts, so range partitioning needs no sampling pass over the texts.
    words_per_partition = (
        positions_df.agg(F.max("position")).first()[0] or 0
    ) // n_partitions + 1
    return (
        to_keyed_rows(documents_df, "text", "source")
        .dropDuplicates(["key"])
        .join(positions_df, "key")
        .repartitionById(
            n_partitions, F.floor(F.col("position") / words_per_partition).cast("int")
        )
        .sortWithinPartitions("position", "key")
        .select("row.*")
    )


def _assign_copy_positions(
    documents_df: DataFrame, schedules_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per document and epoch, with a ``position`` that is null unless that copy is sampled."""
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    sizes_df = materialize(
        documents_df.select(
            document_key("text", "source"), _null_safe_source_key(), word_count
        ).distinct()
    )
    sources_df = _with_targets(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        schedules_df,
        settings,
    )
    total_rates = F.lit(_sum_rates(sources_df))
    midpoint = F.col("words_before") + F.col("size") / 2
    is_sampled = (F.col("size") > 0) & (midpoint < F.col("target"))
    return (
        _compute_word_offsets(sizes_df, sources_df, settings)
        .withColumn(
            "phase", F.size(F.filter("demand", lambda demand: demand <= midpoint)) - 1
        )
        .withColumn(
            "share",
            _solve_phase_fraction(
                F.col("rates"), midpoint - F.col("demand")[F.col("phase")]
            ),
        )
        .withColumn(
            "position",
            F.when(is_sampled, F.floor(_demand_at(total_rates, F.col("share")))),
        )
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def _with_targets(
    sources_df: DataFrame, schedules_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add each source's ``target``, its ``rates`` in words per phase, and its cumulative ``demand`` before each phase.

    A phase is the interval between two consecutive schedule knots.
    """
    schedules_df, n_knots = _validate_schedules(schedules_df)
    weighted_df = materialize(
        sources_df.join(schedules_df, "source", "left")
        .withColumn("weights", F.coalesce("weights", F.lit([0.0] * n_knots)))
        .withColumn("weight", _integral(F.col("weights"), F.lit(n_knots - 1)))
        .withColumn("supply", F.col("source_size") * float(settings.max_epochs))
    )
    scale = F.coalesce(F.try_divide("target", "weight"), F.lit(0.0))
    return (
        weighted_df.withColumn(
            "target",
            F.least(
                "supply",
                F.col("weight") * _solve_words_per_weight(weighted_df, settings),
            ),
        )
        .withColumn("rates", F.transform("weights", lambda weight: weight * scale))
        .select(
            "source",
            "source_size",
            "target",
            "rates",
            _demand_before_phases(F.col("rates")).alias("demand"),
        )
    )


def _validate_schedules(schedules_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and validate the schedules, returning them with their common number of knots."""
    schedules_df = materialize(
        schedules_df.select(
            _null_safe_source_key(), F.col("weights").cast("array<double>")
        ).distinct()
    )
    n_knots = F.size("weights")
    is_valid = F.forall(
        "weights", lambda weight: (weight >= 0) & (weight < math.inf)
    ) & (n_knots >= 2)
    n_rows, n_valid, min_knots, max_knots = schedules_df.agg(
        F.count("*"),
        F.count_distinct(F.when(is_valid, F.col("source"))),
        F.min(n_knots),
        F.max(n_knots),
    ).first()
    if n_valid < n_rows or min_knots != max_knots:
        raise ValueError(
            "each source needs one schedule, all equally long, of two or more finite weights from zero up"
        )
    return schedules_df, max_knots or 2


def _solve_words_per_weight(sources_df: DataFrame, settings: MixSettings) -> float:
    """Solve for the words per unit of weight at which the targets use up the budget.

    This is water-filling: each iteration redistributes the shortfall of exhausted sources among the rest.
    """
    words_per_weight = 0.0
    while True:
        is_exhausted = F.col("supply") <= F.col("weight") * words_per_weight
        total_words, exhausted_words, remaining_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_exhausted, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_exhausted, F.col("weight").cast(_DECIMAL_TYPE))),
        ).first()
        if not remaining_weight:
            return words_per_weight
        next_estimate = (
            settings.budget * total_words - settings.max_epochs * exhausted_words
        ) / float(remaining_weight)
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _sum_rates(sources_df: DataFrame) -> list[float]:
    """Sum the rates of all sources at each schedule knot."""
    rates_df = sources_df.select(F.posexplode("rates").alias("moment", "rate"))
    rate_totals = (
        rates_df.groupBy("moment")
        .agg(F.sum(F.col("rate").cast(_DECIMAL_TYPE)))
        .collect()
    )
    return [float(rate) for _, rate in sorted(rate_totals)] or [0.0, 0.0]


def _compute_word_offsets(
    sizes_df: DataFrame, sources_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per document and epoch, with its source's columns and its ``words_before`` offset in that source.

    Documents are ordered by a seeded hash and bucketed by its leading bits. Each window computes a running sum over
    one bucket or over one source's bucket totals, so no window partition has to hold an entire source.
    """
    bucket_bits = get_shuffle_partitions(sizes_df.sparkSession).bit_length()
    copies_df = (
        sizes_df.withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(1), F.lit(math.ceil(settings.max_epochs)))),
        )
        .withColumn("draw", F.xxhash64("key", "epoch", F.lit(settings.seed)))
        .withColumn("stretch", F.shiftright("draw", 64 - bucket_bits))
    )
    bucket_keys = ["source", "epoch", "stretch"]
    buckets_df = (
        copies_df.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .join(sources_df, "source")
        .withColumn(
            "words_before", _cumulative_size_before(["source"], ["epoch", "stretch"])
        )
        .drop("size")
    )
    offset_in_bucket = _cumulative_size_before(bucket_keys, ["draw", "key"])
    return copies_df.join(buckets_df, bucket_keys).withColumn(
        "words_before", F.col("words_before") + offset_in_bucket
    )


def _cumulative_size_before(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _integral(rates: Column, n_phases: Column) -> Column:
    """Integrate a schedule over its first ``n_phases`` phases using the trapezoidal rule."""
    left_sum = F.aggregate(
        F.slice(rates, 1, n_phases), F.lit(0.0), lambda acc, rate: acc + rate
    )
    return left_sum + (rates[n_phases] - rates[0]) / 2


def _demand_before_phases(rates: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.size(rates) - 2),
        lambda n_phases: _integral(rates, n_phases),
    )


def _demand_at(rates: Column, fraction: Column) -> Column:
    """Return the cumulative demand in words once ``fraction`` of the row's ``phase`` has elapsed."""
    phase = F.col("phase")
    return _integral(rates, phase) + fraction * (
        rates[phase] + fraction * (rates[phase + 1] - rates[phase]) / 2
    )


def _solve_phase_fraction(rates: Column, n_words: Column) -> Column:
    """Solve the quadratic in ``_demand_at`` for the fraction of the row's ``phase`` that consumes ``n_words``."""
    start_rate = rates[F.col("phase")]
    end_rate = rates[F.col("phase") + 1]
    rate_at_fraction = F.sqrt(
        F.greatest(
            start_rate * start_rate + 2 * (end_rate - start_rate) * n_words, F.lit(0.0)
        )
    )
    return F.coalesce(
        F.try_divide(2 * n_words, start_rate + rate_at_fraction), F.lit(0.0)
    )
