"""Test source mixing targets against a pure-Python reference, and positions against the weight schedules."""

from collections import Counter

import pytest

from carstrata.llm.curriculum import (
    MixSettings,
    mix_documents,
    plan_mix,
    assign_schedules_round_robin,
)
from carstrata.session import settings
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_rows, make_documents_df, random_text


def make_schedules_df(spark, **weights):
    rows = [
        (source, list(map(float, schedule))) for source, schedule in weights.items()
    ]
    return spark.createDataFrame(rows, "source string, weights array<double>")


def test_targets_are_redistributed_and_met_regardless_of_partitioning(spark):
    rows = (
        make_edge_case_rows()
        + [(100 + n, random_text(n, 5 + n % 40), "Zzzéé😀"[n % 6]) for n in range(600)]
        + [(99, "", "none")]
    )
    corpus_df = make_documents_df(spark, rows)
    mix_settings = MixSettings(budget=0.7, max_epochs=2)
    schedules_df = assign_schedules_round_robin(corpus_df, [(8, 2), (2, 2), (0, 2)])
    plan = collect_sorted(plan_mix(corpus_df, schedules_df, mix_settings))

    word_counts = Counter()
    for _, text, source in set(rows):
        word_counts[source] += len(brute_force.split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    targets = brute_force.allocate_budget(
        word_counts,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        0.7,
        2,
    )
    assert len(plan) == len(set(rows))
    for source, target in targets.items():
        _, doc_sizes, source_sizes, source_targets, sampled_sizes, *_ = zip(
            *(row for row in plan if row[5] == source)
        )
        assert (set(source_sizes), list(set(source_targets))) == (
            {word_counts[source]},
            [pytest.approx(target)],
        )
        assert abs(sum(sampled_sizes) - target) <= max(doc_sizes) / 2
        assert all(
            n_words in (0, size, 2 * size)
            for n_words, size in zip(sampled_sizes, doc_sizes, strict=True)
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            collect_sorted(
                plan_mix(corpus_df.repartition(3), schedules_df, mix_settings)
            )
            == plan
        )


def test_mix_follows_schedules_and_is_sorted_by_position(spark):
    corpus_df = make_documents_df(
        spark,
        [
            (n, random_text(n, 10), ["falls", "rises", "unweighted"][n % 3])
            for n in range(1200)
        ],
    )
    schedules_df = make_schedules_df(spark, falls=(1, 0.5, 0), rises=(0, 0.5, 1))
    mix_settings = MixSettings(budget=4 / 3)
    mixed_rows = mix_documents(corpus_df, schedules_df, mix_settings).collect()
    assert set(mixed_rows) == set(corpus_df.filter("source <> 'unweighted'").collect())
    quarters = [
        Counter(row.source for row in mixed_rows[start : start + 400])
        for start in range(0, 1600, 400)
    ]
    assert [quarter["rises"] for quarter in quarters] == pytest.approx(
        [50, 150, 250, 350], abs=1
    )
    assert (
        len(
            {
                row.doc_id
                for row in [row for row in mixed_rows if row.source == "falls"][:400]
            }
        )
        == 400
    )

    doc_positions = collect_sorted(
        plan_mix(corpus_df, schedules_df, mix_settings).selectExpr(
            "explode(positions)", "doc_id"
        )
    )
    assert [doc_id for _, doc_id in doc_positions] == [row.doc_id for row in mixed_rows]
    assert [position for position, _ in doc_positions] == pytest.approx(
        range(5, 16_000, 10), abs=10
    )


def test_source_is_excluded_while_its_weight_is_zero(spark):
    corpus_df = make_documents_df(
        spark,
        [
            (n, random_text(n, 10), "pauses" if n < 100 else "steady")
            for n in range(400)
        ],
    )
    plan_df = plan_mix(
        corpus_df, make_schedules_df(spark, pauses=(1, 0, 0, 1), steady=(1, 1, 1, 1))
    ).filter("source = 'pauses'")
    positions = [
        position
        for (position,) in collect_sorted(plan_df.selectExpr("explode(positions)"))
    ]
    assert len(positions) == 100
    assert positions[49] < 1500 and positions[50] > 2500


@pytest.mark.parametrize(
    "weights",
    [{"a": (1,)}, {"a": (1, -1)}, {"a": (1, "nan")}, {"a": (1, 1), "b": (1, 1, 1)}],
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="one schedule"):
        plan_mix(make_documents_df(spark, []), make_schedules_df(spark, **weights))
