"""Test quality metrics against a pure-Python reference, and host filtering on synthetic hosts."""

import random
from collections import Counter

import pytest

from carstrata.crosscheck import crosscheck_sql
from carstrata.llm.host_rules import (
    MEASURES,
    QualityRules,
    drop_rejected,
    fit_prior,
    evaluate_hosts,
    evaluate_documents,
)
from carstrata.llm.queries import quality_rules
from carstrata.session import settings
from tests.builders import make_df, collect_sorted
from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_rows, make_documents_df, random_text


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices("ab  \n|", k=3 * n)), "c") for n in range(150)
    ]
    expected = []
    for doc_id, text, _ in rows:
        metrics = brute_force.measures(text)
        base_failed = (
            metrics["n_words"] < 50
            or 2 * metrics["n_repeat_words"] > metrics["n_words"]
        )
        expected.append((doc_id, *metrics.values(), base_failed))
    evaluated_df = evaluate_documents(make_documents_df(spark, rows))
    assert Counter(
        collect_sorted(evaluated_df, "doc_id", *MEASURES, "base_failed")
    ) == Counter(expected)
    assert evaluated_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_drops_all_documents_of_spam_host_but_keeps_low_volume_host(spark):
    clean_text = random_text(1)
    spam_text = random_text(1).replace(" ", " | ")
    spam_sources = [
        "https://www.Spam.example/a?b",
        "http://spam.example:80/c",
        "spam.example",
    ]
    pages = [(spam_text, source) for source in spam_sources for _ in range(10)] + [
        (clean_text, spam_sources[0])
    ]
    pages += [
        (spam_text, "small"),
        (spam_text, "small"),
        (clean_text, "small"),
        (clean_text, None),
        ("too short", None),
        (spam_text, " "),
    ]
    pages += [
        (spam_text if n < host % 4 else clean_text, f"good{host}")
        for host in range(20)
        for n in range(20)
    ]
    corpus_df = make_documents_df(
        spark, [(doc_id, *page) for doc_id, page in enumerate(pages)]
    )

    evaluated_df = evaluate_documents(corpus_df).filter("doc_id BETWEEN 30 AND 36")
    assert collect_sorted(
        evaluated_df, "doc_id", "host", "rule_failed", "host_rejected", "kept"
    ) == [
        (30, "spam.example", False, True, False),
        (31, "small", True, False, True),
        (32, "small", True, False, True),
        (33, "small", False, False, True),
        (34, None, False, False, True),
        (35, None, True, False, False),
        (36, None, True, False, True),
    ]
    assert collect_sorted(drop_rejected(corpus_df)) == collect_sorted(
        corpus_df.filter("doc_id > 30 AND doc_id <> 35")
    )


@pytest.mark.parametrize("broadcast_limit", ["2k", "-1"])
def test_shuffles_documents_only_if_rejected_hosts_cannot_be_broadcast(
    spark, broadcast_limit
):
    short_rows = [(100 + n, f"too short {n}", "junk") for n in range(2000)]
    clean_rows = [(5000 + n, random_text(n), f"good{n % 4}") for n in range(1000)]
    corpus_df = make_documents_df(
        spark,
        [
            *short_rows,
            (99, random_text(99), "junk"),
            *clean_rows,
            (None, random_text(1), None),
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        filtered_df = drop_rejected(corpus_df)
        is_shuffled = (
            "hashpartitioning"
            in filtered_df._jdf.queryExecution().executedPlan().toString()
        )
        assert collect_sorted(filtered_df) == collect_sorted(
            corpus_df.filter("source IS DISTINCT FROM 'junk'")
        )
    assert is_shuffled == (broadcast_limit == "-1")


@pytest.mark.parametrize("usual_rate", [0.1, 0.5, 0.6, 0.8])
def test_rejects_only_hosts_far_above_baseline_failure_rate(spark, usual_rate):
    rng = random.Random(2)
    hosts = [
        (
            f"usual{n}",
            2000,
            rng.binomialvariate(2000, usual_rate + rng.uniform(-0.02, 0.02)),
        )
        for n in range(40)
    ]
    schema = {"host": "string", "n_documents": "bigint", "n_failed": "bigint"}
    evaluated_df = evaluate_hosts(
        make_df(spark, schema, [*hosts, ("junk", 2000, 1900)]), QualityRules()
    )
    assert collect_sorted(evaluated_df.filter("host_rejected"), "host") == [("junk",)]


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(1)
    hosts = [
        (n, rng.binomialvariate(n, rng.betavariate(2, 8)))
        for n in rng.choices(range(1, 60), k=5000)
    ]
    prior = fit_prior(
        make_df(spark, {"n_documents": "bigint", "n_failed": "bigint"}, hosts)
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_query_matches_crosscheck_sql(spark, sample_archive):
    assert_same_rows(
        quality_rules(spark, sample_archive),
        run_sql(sample_archive, crosscheck_sql(quality_rules)),
    )
