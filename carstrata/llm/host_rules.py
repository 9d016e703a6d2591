"""Host-level quality filtering, using only native Spark expressions.

Documents are checked against the rules and failures are aggregated by host. Failure rates are noisy for small hosts,
so they are shrunk towards the corpus rate using a beta prior fitted to all hosts. If a host's documents mostly fail,
its remaining documents are rejected too. Host results are broadcast if small enough; otherwise a salted join is used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstrata.llm.documents import WORD_PATTERN, doc_id, text_or_empty, words
from carstrata.operators.joins import skewed_left_join
from carstrata.storage.scratch import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# Lower bound on the prior's effective sample size, in documents.
_MIN_PRIOR_STRENGTH = 2


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A document that fails either of the first two rules (the base rules) is rejected outright. Failing any rule counts
    against its host. A host is rejected if its smoothed failure rate exceeds ``max_host_failure_rate`` by more than
    ``host_margin`` posterior standard deviations.

    If the corpus-wide failure rate is high, typical hosts would exceed that threshold. It is then raised to the corpus
    failure rate plus ``min_host_excess`` times the corpus pass rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_chars: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5
    host_margin: float = 1.0
    min_host_excess: float = 0.25


class BetaPrior(NamedTuple):
    """A beta prior on a host's failure rate, equivalent to observing ``strength`` documents failing at rate ``mean``."""

    mean: float
    strength: float


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``MEASURES``, ``base_failed`` and ``kept``, plus its host evaluation details.

    The host is the domain of ``source`` if it is a URL, otherwise its text. Documents without a source are subject only
    to the base rules. Null texts have zero words, duplicate rows are counted separately, and null ids are preserved.
    """
    flagged_df = _with_failure_flags(
        materialize(_compute_measures(documents, doc_id())), rules
    )
    result_columns = (
        "base_failed",
        "kept",
        "rule_failed",
        "host",
        "host_failure_rate",
        "host_rejected",
    )
    return (
        skewed_left_join(
            flagged_df,
            evaluate_hosts(_aggregate_by_host(flagged_df), rules),
            ["host"],
            "has_host",
        )
        .withColumn("host_rejected", F.col("has_host") & F.col("host_rejected"))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .select(F.col("document").alias("doc_id"), *MEASURES, *result_columns)
    )


def drop_rejected(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``.

    Rows are materialized once with their measures. Text is shuffled only if too many hosts are rejected to broadcast.
    """
    flagged_df = _with_failure_flags(
        materialize(_compute_measures(documents, F.struct("*"))), rules
    )
    rejected_hosts = materialize(
        evaluate_hosts(_aggregate_by_host(flagged_df), rules)
        .filter("host_rejected")
        .select("host")
    )
    passed_df = flagged_df.filter(~F.col("base_failed")).select("host", "document")
    joined_df = skewed_left_join(passed_df, rejected_hosts, ["host"], "host_rejected")
    return joined_df.filter(~F.col("host_rejected")).select("document.*")


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``n_documents`` and ``n_failed`` by the method of moments (Kleinman, 1973).

    Lower overdispersion across hosts gives a stronger prior, capped at the total document count.
    """
    n = F.col("n_documents").cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, size_squares, failure_squares = host_counts.agg(
        F.count("*"), F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n)
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, _MIN_PRIOR_STRENGTH)
    mean = n_failed / n_docs
    overdispersion = (
        failure_squares - n_failed * mean - mean * (1 - mean) * (n_hosts - 1)
    )
    max_overdispersion = (
        mean * (1 - mean) * (n_docs - size_squares / n_docs - (n_hosts - 1))
    )
    strength = (
        max_overdispersion / overdispersion - 1
        if overdispersion > 1e-9 * n_docs
        else n_docs
    )
    return BetaPrior(mean, max(_MIN_PRIOR_STRENGTH, min(strength, n_docs)))


def evaluate_hosts(host_counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the smoothed ``host_failure_rate`` and ``host_rejected`` from per-host ``n_documents`` and ``n_failed``."""
    prior = fit_prior(host_counts)
    posterior_strength = F.col("n_documents") + prior.strength
    smoothed_rate = (
        F.col("n_failed") + prior.mean * prior.strength
    ) / posterior_strength
    stddev = F.sqrt(smoothed_rate * (1 - smoothed_rate) / (posterior_strength + 1))
    threshold = max(
        rules.max_host_failure_rate,
        prior.mean + rules.min_host_excess * (1 - prior.mean),
    )
    is_rejected = smoothed_rate - rules.host_margin * stddev > threshold
    return host_counts.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def _aggregate_by_host(flagged_df: DataFrame) -> DataFrame:
    counts = F.count("*").alias("n_documents"), F.count_if("rule_failed").alias(
        "n_failed"
    )
    return materialize(
        flagged_df.filter(F.isnotnull("host")).groupBy("host").agg(*counts)
    )


def _with_failure_flags(measures_df: DataFrame, rules: QualityRules) -> DataFrame:
    n_words, (min_mean_chars, max_mean_chars) = F.col("n_words"), rules.mean_word_chars
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    rule_failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (F.col("n_dup_lines") > rules.max_dup_line_share * F.col("n_lines"))
        | ~F.col("word_chars").between(
            min_mean_chars * n_words, max_mean_chars * n_words
        )
    )
    return measures_df.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )


def _compute_measures(documents: DataFrame, document_col: Column) -> DataFrame:
    """Return each row's ``document``, ``host`` and measures. Reused arrays get a column to avoid recomputation."""
    text = F.col("text")
    tokenized_df = (
        documents.select(
            document_col.alias("document"),
            _extract_host(text_or_empty("source")).alias("host"),
            text_or_empty(),
        )
        .withColumns(
            {
                "words": words(text),
                "lines": F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
            }
        )
        .withColumn("hashes", _window_hashes(F.col("words")))
        .withColumn(
            "windows", _candidate_duplicate_windows(F.col("words"), F.col("hashes"))
        )
        .withColumn(
            "repeats",
            F.sort_array(
                _filter_adjacent_duplicates(
                    F.col("windows"), lambda window: window["text"]
                )["start"]
            ),
        )
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
    }
    return tokenized_df.select(
        "document",
        "host",
        *(expr.cast("bigint").alias(name) for name, expr in measures.items())
    )


def _extract_host(source: Column) -> Column:
    host = F.lower(F.coalesce(F.try_parse_url(source, F.lit("HOST")), F.trim(source)))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def _window_hashes(tokens: Column) -> Column:
    """Return a sorted array with one bigint per window: its hash in the high 32 bits and its start in the low 32."""

    def pack_window(first_word: Column, start: Column) -> Column:
        next_words = (tokens[start + offset] for offset in range(1, _WINDOW_WORDS))
        return F.shiftleft(
            F.hash(first_word, *next_words).cast("bigint"), 32
        ).bitwiseOR(start)

    n_windows = F.greatest(F.size(tokens) - _WINDOW_WORDS + 1, F.lit(0))
    return F.sort_array(F.transform(F.slice(tokens, 1, n_windows), pack_window))


def _candidate_duplicate_windows(tokens: Column, hashes: Column) -> Column:
    """Return sorted ``(text, start)`` structs for windows with duplicate hashes. Only these need a text comparison."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int").alias("start")
        return F.struct(
            F.array_join(F.slice(tokens, start + 1, _WINDOW_WORDS), " ").alias("text"),
            start,
        )

    return F.sort_array(
        F.transform(
            _filter_adjacent_duplicates(
                hashes, lambda packed: F.shiftright(packed, 32)
            ),
            unpack_window,
        )
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that have the same key as an adjacent element."""
    return F.filter(
        sorted_array,
        lambda x, i: key(x).isin(
            key(F.get(sorted_array, i - 1)), key(F.get(sorted_array, i + 1))
        ),
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the ascending ``starts``, counting overlapping words only once."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)
