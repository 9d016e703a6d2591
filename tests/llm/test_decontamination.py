"""Test fingerprints and the Hamming index against brute force, and leak detection on synthetic benchmark items."""

import random
from itertools import product

import numpy as np
import pytest

from carstrata.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from carstrata.llm.hamming_index import HammingIndex
from carstrata.llm.simhash import simhash, window_simhashes
from tests.builders import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_rows, make_documents_df, random_text


def make_benchmark_df(spark, items):
    return make_df(spark, {"item_id": "bigint", "text": "string"}, items)


def test_window_fingerprints_match_brute_force():
    hashes = np.random.default_rng(0).integers(2**64, size=9000, dtype=np.uint64)
    sizes = [1, 2, 3, 4, 13, 64, 65, 300]
    actual = window_simhashes(hashes, sizes, len(hashes))
    for row, size in enumerate(sizes):
        for start in (0, 1, 8000, 8191, 8192, len(hashes) - size):
            assert actual[row, start] == brute_force.bitwise_majority(
                hashes[start : start + size].tolist()
            )
    assert simhash(hashes) == brute_force.bitwise_majority(hashes.tolist())


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 19, 30])
def test_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] * 2
    bit_flips = (
        rng.sample(range(64), rng.choice([0, radius, radius, radius + 1]))
        for _ in range(2000)
    )
    queries = [
        rng.choice(fingerprints) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    pairs = product(enumerate(queries), enumerate(fingerprints))
    expected = {
        (query_idx, entry_idx)
        for (query_idx, query), (entry_idx, entry) in pairs
        if (query ^ entry).bit_count() <= radius
    }
    assert (
        HammingIndex(np.array(fingerprints, np.uint64), radius).search(
            np.array(queries, np.uint64)
        )
        == expected
    )


@pytest.mark.parametrize(
    "words_per_pass", [10**6, 100], ids=["one pass", "several passes"]
)
def test_locates_injected_items_and_keeps_clean_documents(spark, words_per_pass):
    short = "Die Straße ist heute sehr naß"
    medium = random_text(101, 60)
    long = random_text(102, 300)
    items = [
        (1, short),
        (2, medium),
        (2, medium),
        (3, long),
        (None, random_text(103, 20)),
        (5, "子曰學而時習之不亦說乎"),
    ]
    items += [(6, None), (7, ""), (8, "two words")]
    edited = " ".join(
        "other" if i == 30 else word for i, word in enumerate(medium.split())
    )
    contaminated_rows = [
        (100, f"{random_text(1, 50)} {short.upper()}!! {short}"),
        (101, medium.replace(" ", ",\n")),
        (102, f"{random_text(2, 70_000)} {long} {medium}"),
        (103, f"{random_text(3, 7)} {edited} {random_text(4)}"),
        (104, medium.rsplit(" ", 2)[0]),
        (None, random_text(103, 20)),
        (106, "他說：子曰，學而時習之，不亦說乎？"),
    ]
    half_item_rows = [
        (110, f"{random_text(5)} {medium[: len(medium) // 2]}"),
        (111, f"{medium[len(medium) // 2 :]} {random_text(6)}"),
    ]
    clean_rows = [
        *make_edge_case_rows(),
        *half_item_rows,
        (112, " ".join(reversed(medium.split()))),
    ]
    corpus_df = make_documents_df(spark, contaminated_rows + clean_rows)
    settings = LeakSettings(words_per_pass=words_per_pass)

    actual = find_leaks(corpus_df, make_benchmark_df(spark, items), settings).collect()
    assert len(actual) == len(contaminated_rows + clean_rows)
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in actual if row.leaks} == {
        100: [(1, 1, 50, 6)],
        101: [(2, 1, 0, 60)],
        102: [(3, 1, 70_000, 300), (2, 1, 70_300, 60)],
        103: [(2, pytest.approx(51 / 56), 7, 60)],
        104: [(2, pytest.approx(54 / 56), 0, 58)],
        None: [(None, 1, 0, 20)],
        106: [(5, 1, 2, 11)],
    }
    assert collect_sorted(
        drop_contaminated(corpus_df, make_benchmark_df(spark, items), settings)
    ) == collect_sorted(make_documents_df(spark, clean_rows))


def test_shared_preamble_alone_is_not_a_leak(spark):
    preamble = random_text(1, 56)
    items = [(n, f"{preamble} {random_text(100 + n, 4)}") for n in range(60)]
    corpus_df = make_documents_df(
        spark, [(1, f"{preamble} {random_text(2)}"), (2, items[7][1])]
    )
    leaks_df = find_leaks(corpus_df, make_benchmark_df(spark, items))
    assert collect_sorted(leaks_df, "doc_id", "leaks.item_id") == [(1, []), (2, [7])]
    assert collect_sorted(
        drop_contaminated(corpus_df, make_benchmark_df(spark, []))
    ) == collect_sorted(corpus_df)


def test_window_size_tracks_item_length():
    assert [LeakSettings().window_size(n_words) for n_words in range(1, 400)] == list(
        range(399)
    )


def make_near_duplicates(item, seed):
    """Return synthetic documents, as word lists, containing edited or truncated copies of a benchmark item."""
    rng = random.Random(seed)
    filler = random_text(10_000 + seed, 60).split()
    prefix = filler[:20]
    suffix = filler[20:40]
    n_leading_edits = (len(item) - 4) // 5

    def replace_words(*positions):
        return [
            *prefix,
            *(
                filler[40 + i % 20] if i in positions else word
                for i, word in enumerate(item)
            ),
            *suffix,
        ]

    first_pos, second_pos, phrase_start = rng.sample(range(len(item) - 2), 3)
    edited = [
        replace_words(first_pos),
        replace_words(first_pos, second_pos),
        replace_words(*range(phrase_start, phrase_start + 3)),
        replace_words(*range(n_leading_edits)),
    ]
    return [
        *edited,
        prefix + item[5:] + suffix,
        prefix + item[:-5],
        item[5:] + suffix,
        item[2:-3],
    ]


def assert_leaks_match_brute_force(spark, texts, items, min_similarity):
    expected = brute_force.leaks(texts, items, min_similarity)
    assert sum(map(bool, expected)) > len(texts) / 3
    corpus_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    settings = LeakSettings(min_similarity=min_similarity)
    actual = {
        row.doc_id: sorted(map(tuple, row.leaks))
        for row in find_leaks(corpus_df, benchmark_df, settings).collect()
    }
    assert actual == dict(enumerate(expected))
    clean_ids = [(doc_id,) for doc_id, leaks in enumerate(expected) if not leaks]
    assert (
        collect_sorted(drop_contaminated(corpus_df, benchmark_df, settings), "doc_id")
        == clean_ids
    )


@pytest.mark.parametrize("least", [0.8, 0.6])
def test_leaks_in_edited_and_truncated_copies_match_brute_force(spark, least):
    items = [random_text(n, 15 + n).split() for n in range(70)]
    texts = [
        text
        for seed, item in enumerate(items)
        for text in make_near_duplicates(item, seed)
    ]
    assert_leaks_match_brute_force(spark, texts, items, least)


def test_detects_item_without_shared_preamble(spark):
    items = [
        f"{random_text(1, 25)} {random_text(100 + n, 45)}".split() for n in range(200)
    ]
    texts = [random_text(2, n).split() + item[25:] for n, item in enumerate(items[:40])]
    assert_leaks_match_brute_force(spark, texts, items, 0.8)
