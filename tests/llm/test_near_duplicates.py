"""Test SimHash near-duplicate grouping against a brute-force reference."""

import random
from collections import Counter

import pytest

from carstrata.llm.near_duplicates import (
    SimHashSettings,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from carstrata.operators.components import find_component_roots
from tests.builders import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_rows, make_documents_df, random_text


def signed(value):
    return value - (value >> 63 << 64)


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    original = random_text(1, 3000)
    rows = make_edge_case_rows() + [(40, original.upper()), (None, original)]
    rows += [(50 + n, f"{original} {random_text(n, 12 * n)}") for n in range(25)]
    fingerprints = [(row[0], brute_force.fingerprint(row[1])) for row in rows]
    groups = brute_force.find_connected_components(
        [value for _, value in fingerprints], radius=4
    )
    assert max(map(len, groups.values())) > 3

    def get_group_id(value):
        return min(
            (
                doc_id
                for doc_id, fingerprint in fingerprints
                if fingerprint in groups[value] and doc_id is not None
            ),
            default=None,
        )

    corpus_df = make_documents_df(spark, rows)
    assert Counter(collect_sorted(find_near_duplicate_groups(corpus_df))) == Counter(
        (i, signed(v), get_group_id(v)) for i, v in fingerprints
    )
    deduplicated_rows = collect_sorted(drop_near_duplicates(corpus_df))
    assert Counter(row[0] for row in deduplicated_rows) == Counter(
        get_group_id(min(group)) for group in set(groups.values())
    )
    assert set(deduplicated_rows) <= set(collect_sorted(corpus_df))


@pytest.mark.parametrize(
    "max_group", [10**6, 100, 0.1], ids=["one group", "5 groupings", "15 groupings"]
)
def test_tiling_and_grouping_preserve_connected_components(spark, max_group):
    rng = random.Random(2)
    fingerprints = {0, 2**64 - 1, 2**63, 0b1111, 2**64 - 32}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            fingerprints.add(value)
    fingerprints_df = make_df(
        spark, {"fingerprint": "bigint"}, [(signed(value),) for value in fingerprints]
    )
    edges_df = find_near_duplicate_edges(
        fingerprints_df, SimHashSettings(tile_size=16, max_group=max_group)
    )
    roots = {
        signed(value): min(map(signed, group))
        for value, group in brute_force.find_connected_components(
            fingerprints, 4
        ).items()
    }
    assert dict(collect_sorted(find_component_roots(edges_df))) == {
        node: root for node, root in roots.items() if node != root
    }


def test_edge_count_stays_linear_for_large_near_duplicate_group(spark):
    fingerprints = {
        0x0F0F_0F0F_0F0F_0F0F ^ 1 << a ^ 1 << b for a in range(63) for b in range(a)
    }
    edges_df = find_near_duplicate_edges(
        make_df(spark, {"fingerprint": "bigint"}, zip(fingerprints)), SimHashSettings()
    )
    assert len(fingerprints) - 1 <= edges_df.count() < 5 * len(fingerprints)
