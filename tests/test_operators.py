"""Tests for the shared operators against brute-force results."""

import random
from bisect import bisect_left
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from carstrata.operators.components import find_component_roots
from carstrata.operators.enrich import attach_specs
from carstrata.operators.joins import prefilter_by_batch_ids
from carstrata.operators.order_statistics import compute_order_statistics
from carstrata.operators.ordering import with_global_rank, with_previous
from carstrata.operators.rules import (
    SILVER_RULES,
    Rule,
    enforce_rules,
    filter_invalid_rows,
)
from carstrata.operators.totals import compute_silver_totals
from carstrata.session import settings
from tests.builders import (
    at,
    make_df,
    record,
    make_records_df,
    collect_sorted,
    spec,
    make_specs_df,
)

# Disable broadcast joins and partition coalescing so that small inputs behave like large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_row_failing_two_rules_is_counted_per_rule_and_dropped_once(spark):
    rules = [*SILVER_RULES, Rule("it's clean", "emissioni_co2_gkm >= 0")]
    valid_co2 = {"emissioni_co2_gkm": 1.0}
    records_df = make_records_df(
        spark,
        [
            record(1, marca="", **valid_co2),
            record(None, marca=None, **valid_co2),
            record(3),
        ],
    )
    valid_df, get_rule_counts = enforce_rules(records_df, rules)
    assert collect_sorted(valid_df, "id") == [(1,)]
    expected_counts = {
        "n_checked": 3,
        "n_passed": 2,
        "n_failed": 1,
        "n_dropped": 2,
        "n_kept": 1,
    }
    assert get_rule_counts() == [
        {"rule_name": rule.name} | expected_counts for rule in rules
    ]
    assert collect_sorted(filter_invalid_rows(records_df, rules), "failed_rules") == [
        ("id_valido,marca valida",),
        ("it's clean",),
    ]


def test_rejects_duplicate_rule_names(spark):
    with pytest.raises(ValueError, match="different names"):
        enforce_rules(spark.range(1), [Rule("a", "id > 0"), Rule("a", "id > 1")])


def test_specs_join_matches_keys_exactly_and_fans_out_on_duplicates(spark):
    records_df = make_records_df(
        spark, [record(1), record(2, modello=None), record(3, marca="alba"), record(4)]
    )
    specs_df = make_specs_df(
        spark,
        [spec(1, 90), spec(1, 150), spec(2, modello=None), spec(3), spec(4, None)],
    )
    assert collect_sorted(
        attach_specs(records_df, specs_df), "id", "potenza_cv", "has_specs"
    ) == [
        (1, 90, True),
        (1, 150, True),
        (2, None, False),
        (3, None, False),
        (4, None, True),
    ]


def test_prefilter_applies_only_when_batch_is_much_smaller_and_broadcastable(spark):
    table_df = spark.range(1000).selectExpr("id div 2 AS id")
    batch_df = spark.range(2).selectExpr("1L AS id")
    assert collect_sorted(prefilter_by_batch_ids(table_df, batch_df)) == [(1,), (1,)]
    assert prefilter_by_batch_ids(table_df, spark.range(500)) is table_df
    huge_df = spark.range(10**12)
    assert prefilter_by_batch_ids(huge_df, spark.range(5_000_000)) is huge_df


def test_totals_do_not_materialize_ten_billion_row_join(spark):
    join_key_exprs = ["7L AS id", "'Alba' AS marca", "'Uno' AS modello"]
    records_df = spark.range(100_000).selectExpr(*join_key_exprs, "2D AS autonomia_km")
    specs_df = spark.range(100_000).selectExpr(
        *join_key_exprs, "if(id < 25000, 50D, 150D) AS potenza_cv"
    )
    totals_df = compute_silver_totals(
        records_df, specs_df, measures=["autonomia_km", "potenza_cv"]
    )
    units_df = totals_df.withColumns(
        {"range": F.col("autonomia_km.units"), "power": F.col("potenza_cv.units")}
    )
    assert collect_sorted(
        units_df, "classe_potenza", "n_veicoli", "range", "power"
    ) == [
        ("Lenta", 2.5e9, 2 * 2.5e9, 50 * 2.5e9),
        ("Media", 7.5e9, 2 * 7.5e9, 150 * 7.5e9),
    ]


def test_global_rank_is_correct_and_splits_hot_key_across_partitions(spark):
    key = "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 99 THEN id div 2 END AS k"
    keys_df = spark.range(9000, numPartitions=8).selectExpr(key)
    with settings(spark, LARGE_INPUT_CONF):
        rows = (
            with_global_rank(keys_df, ["k"])
            .selectExpr("coalesce(k, -1)", "rank", "spark_partition_id()")
            .collect()
        )
    keys, ranks, partition_ids = map(list, zip(*rows, strict=True))
    assert len(keys) == 9000
    assert keys == sorted(keys)
    assert ranks == [bisect_left(keys, key) + 1 for key in keys]
    assert max(map(partition_ids.count, set(partition_ids))) < 2500


def test_with_previous_lags_across_range_partitions(spark):
    rng = random.Random(4)
    timestamps = [at("2025-04-05T14:30") + timedelta(microseconds=n) for n in range(50)]
    strings = ['a"', "à", "z\n"]
    keys = sorted(
        {
            (rng.choice([7, 7, n]), rng.choice(timestamps), rng.choice(strings))
            for n in range(2000)
        }
    )
    schema = {"id": "bigint", "t": "timestamp", "s": "string", "n": "bigint"}
    df = make_df(spark, schema, [(*key, n) for n, key in enumerate(keys)])
    lagged_df = with_previous(df.repartition(5), ["id", "t", "s"], ["n"]).selectExpr(
        "n", "previous.n AS before"
    )
    assert collect_sorted(lagged_df) == [
        (n, n - 1 if n else None) for n in range(len(keys))
    ]


def test_order_statistics_are_exact(spark):
    rng = random.Random(5)
    groups = [
        [(5.0, 1)],
        [(-1.7e308, 1), (-5e-324, 1), (-0.0, 1), (0.0, 1), (5e-324, 1), (1.7e308, 2)],
        [(1 + n * 1e-12, 1) for n in range(100)],
        [(rng.uniform(-5.00001, -5), rng.randint(1, 5)) for _ in range(3000)],
        [(rng.gauss(0, 100), rng.randint(1, 5)) for _ in range(1000)],
        [(float(rng.randint(-2, 2)), rng.randint(1, 5)) for _ in range(50)],
    ]
    schema = {"g": "bigint", "value": "double", "weight": "bigint"}
    values_df = make_df(
        spark, schema, [(g, *pair) for g, group in enumerate(groups) for pair in group]
    )
    positions = {
        "least": F.lit(1),
        "third": F.ceil(F.col("n") / 3),
        "greatest": F.col("n"),
    }
    stats_df = compute_order_statistics(values_df, ["g"], positions)
    sorted_groups = [
        sorted(value for value, weight in group for _ in range(weight))
        for group in groups
    ]
    assert collect_sorted(stats_df) == [
        (g, len(v), v[0], v[(len(v) + 2) // 3 - 1], v[-1])
        for g, v in enumerate(sorted_groups)
    ]


@pytest.mark.parametrize(
    "spread", [{}, LARGE_INPUT_CONF], ids=["in one task", "over many tasks"]
)
def test_connected_components_handle_long_chains_stars_and_cycles(spark, spread):
    chain = random.Random(6).sample(range(-150, 150), 300)
    star = list(range(1000, 1200))
    cycle = [2**62, 2**62 + 1, 2**62 + 2]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
        (5000, 5000),
    ]
    with settings(spark, spread):
        roots_df = find_component_roots(
            make_df(spark, {"a": "bigint", "b": "bigint"}, edges * 2)
        )
    components = (chain, star, cycle)
    assert collect_sorted(roots_df) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
