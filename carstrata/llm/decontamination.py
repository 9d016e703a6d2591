"""Benchmark decontamination: detect documents that contain leaked benchmark items.

Each document is scanned word by word with sliding windows that match the item lengths. Windows with too few benchmark
shingles to match any item are skipped; the rest get a SimHash of their word bigrams. A multi-index hash table returns
all items of the same size within a Hamming radius derived from the minimum similarity. Each candidate is then verified
against the actual words, using the weighted fraction of the item's shingles in the document's best window.
Shingles are weighted by inverse document frequency (IDF) across items, so a common preamble contributes little.

Matching ignores case, punctuation and whitespace. The items are broadcast, so documents are never shuffled.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstrata.llm.buffers import (
    Texts,
    as_strings,
    counts_to_offsets,
    hash_adjacent_pairs,
    hash_runs,
    expand_group_indices,
)
from carstrata.llm.documents import doc_id, text_or_empty
from carstrata.llm.hamming_index import HammingIndex
from carstrata.llm.simhash import compute_min_radius, simhash, window_simhashes
from carstrata.operators.joins import skewed_join
from carstrata.shipping import ship_package
from carstrata.storage.scratch import materialize

_LEAKS_SQL_TYPE = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: bigint>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_CHUNK_BYTES = 2**20
_FINGERPRINTS_PER_STEP = 2**20
_COMPARISONS_PER_STEP = 2**18
_CELLS_PER_SHINGLE = 32
_MISS_PROBABILITY = 1e-6
_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. A window is a leak if its similarity to an item is at least ``min_similarity``.

    An item is verified against texts that have a window within Hamming distance ``radius`` of it. The default radius
    gives a false negative rate of about one in a million; the rate is higher if a few bigrams dominate the window.

    Items with fewer than ``shingle_words`` words are indistinguishable from ordinary text and never match.

    ``words_per_pass`` limits the broadcast size. A larger benchmark takes more passes, which doesn't affect the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    words_per_pass: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 2:
            raise ValueError("a shingle needs at least two words")

    def window_size(self, n_words: int) -> int:
        """Return the window size in bigrams for an item of this length. Its fingerprint covers all of its bigrams."""
        return max(n_words - 1, 0)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``leaks`` of benchmark items ``(item_id, text)``, sorted by position.

    Each leak holds the ``item_id`` and the ``similarity``, ``first_word`` (0-based) and ``n_words`` of the item's best
    window; ties go to the earliest. A text shorter than an item is a single window. Null and empty texts have no leaks.
    Duplicate documents each produce a row, while items are deduplicated. Null ids are preserved.
    """
    leaks_df = _with_leaks(documents.select(doc_id(), "text"), benchmark, settings)
    return leaks_df.select("row.doc_id", "leaks")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak. An empty benchmark keeps all rows."""
    return (
        _with_leaks(documents, benchmark, settings)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


class _BenchmarkItem(NamedTuple):
    """A benchmark item: its space-joined words, its fingerprint, and its shingle hashes and weights in text order."""

    item_id: int | None
    words: str
    fingerprint: int
    shingles: list[int]
    weights: list[float]

    def fewest_shingles(self, similarity: float) -> int:
        """Return the minimum number of matching shingles that can reach ``similarity``, allowing for rounding error."""
        cumulative_weights = np.cumsum(sorted(self.weights, reverse=True))
        return (
            int(
                cumulative_weights.searchsorted(
                    (similarity - 1e-9) * cumulative_weights[-1]
                )
            )
            + 1
        )


def _with_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_SQL_TYPE).alias("leaks")
    )
    for pass_idx, items in enumerate(
        _batch_items(_build_weighted_items(benchmark, settings), settings)
    ):
        # Materialize earlier passes so their indexes aren't held in memory during this one.
        rows = materialize(rows) if pass_idx else rows
        new_leaks = _find_text_leaks(
            F.col("row.text").cast("string"),
            spark.sparkContext.broadcast(items),
            settings,
        )
        rows = rows.withColumn("leaks", F.concat("leaks", new_leaks))
    sorted_leaks = F.sort_array(
        F.transform(
            "leaks", lambda leak: F.struct(leak["first_word"], leak.alias("leak"))
        )
    )
    return rows.withColumn("leaks", sorted_leaks["leak"])


def _build_weighted_items(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Compute the ``_BenchmarkItem`` fields. A shingle found in k of n items has the IDF weight ln(1 + n / k)."""
    shingle_size = settings.shingle_words

    @F.arrow_udf("words array<string>, fingerprint bigint, shingles array<bigint>")
    def tokenize(texts: pa.Array) -> pa.Array:
        tokens = _TokenizedTexts(as_strings(texts))
        word_lists = pa.array(
            list(map(tokens.between, tokens.offsets[:-1], tokens.offsets[1:])),
            pa.list_(pa.string()),
        )
        window_sizes = map(settings.window_size, np.diff(tokens.offsets).tolist())
        fingerprints = tokens.fingerprints(tokens.offsets[:-1], window_sizes).view(
            np.int64
        )
        hashes = tokens.shingles(shingle_size)
        counts = np.maximum(np.diff(tokens.offsets) - shingle_size + 1, 0)
        hash_lists = pa.array(
            [hashes[start : start + n] for start, n in zip(tokens.offsets, counts)],
            pa.list_(pa.int64()),
        )
        return pa.StructArray.from_arrays(
            [word_lists, fingerprints, hash_lists], ["words", "fingerprint", "shingles"]
        )

    items = benchmark.select(
        F.col("item_id").cast("bigint"), tokenize(text_or_empty()).alias("split")
    ).distinct()
    items = materialize(
        items.select(
            "item_id", "split.*", F.monotonically_increasing_id().alias("number")
        )
    )
    items = items.filter(F.size("words") >= shingle_size)
    positions = F.sequence(F.lit(1), F.size("words") - shingle_size + 1)
    shingle_texts = F.transform(
        positions, lambda pos: F.array_join(F.slice("words", pos, shingle_size), " ")
    )
    shingles = items.select(
        "number", F.posexplode(shingle_texts).alias("place", "shingle")
    )
    weights = shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count_distinct("number")).alias("weight")
    )
    item_weights = (
        skewed_join(shingles, materialize(weights), ["shingle"])
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "weight")))["weight"].alias(
                "weights"
            )
        )
    )
    return (
        items.join(item_weights, "number")
        .withColumn("words", F.array_join("words", " "))
        .select(*_BenchmarkItem._fields)
    )


def _batch_items(
    items: DataFrame, settings: LeakSettings
) -> Iterator[list[_BenchmarkItem]]:
    """Yield items in batches of bounded size, sorted by length so that few window sizes span multiple passes."""
    batch, n_words = [], 0
    for row in items.orderBy(
        F.size("weights"), "fingerprint", "item_id"
    ).toLocalIterator():
        batch.append(_BenchmarkItem(*row))
        n_words += len(row.weights) + settings.shingle_words - 1
        if n_words >= settings.words_per_pass:
            yield batch
            batch, n_words = [], 0
    if batch:
        yield batch


def _find_text_leaks(
    text: Column, broadcast_items: Broadcast, settings: LeakSettings
) -> Column:
    """Return an array column with the leaks of the broadcast items found in ``text``."""

    @F.arrow_udf(_LEAKS_SQL_TYPE)
    def detect_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searcher = _LeakSearcher(broadcast_items.value, settings)
        for texts in batches:
            chunks = (
                _TokenizedTexts(as_strings(chunk.to_arrow()))
                for _, chunk in Texts.of(texts).chunks(_CHUNK_BYTES)
            )
            yield pa.array(
                [leaks for tokens in chunks for leaks in searcher.leaks(tokens)],
                pa.list_(_LEAK_ARROW_TYPE),
            )

    return detect_leaks(text)


class _TokenizedTexts:
    """A batch of texts as one flat sequence of case-folded words. Text i starts at ``offsets[i]``.

    A word is a run of letters and digits, or a single character in scripts that are written without spaces.
    """

    def __init__(self, texts: Sequence[str]):
        normalized = [unicodedata.normalize("NFKC", text).casefold() for text in texts]
        self._text = " ".join(["", *normalized, ""])
        code_points = np.frombuffer(self._text.encode("utf-32-le"), np.uint32)
        char_classes = _build_char_class_table().take(code_points)
        is_boundary = (char_classes[:-1] != _LETTER) | (char_classes[1:] != _LETTER)
        self._starts = (
            np.flatnonzero(is_boundary & (char_classes[1:] != _SEPARATOR)) + 1
        )
        self._ends = np.flatnonzero(is_boundary & (char_classes[:-1] != _SEPARATOR)) + 1
        self.offsets = np.searchsorted(
            self._starts, counts_to_offsets([len(text) + 1 for text in normalized])
        )
        self.pairs = hash_adjacent_pairs(
            hash_runs(code_points, self._starts, self._ends)
        )

    def between(self, start: int, end: int) -> list[str]:
        """Return the words in the index range ``[start, end)``."""
        spans = zip(
            self._starts[start:end].tolist(),
            self._ends[start:end].tolist(),
            strict=True,
        )
        return [self._text[char_start:char_end] for char_start, char_end in spans]

    def shingles(self, n_words: int) -> np.ndarray:
        """Return the hash of every shingle of ``n_words`` consecutive words."""
        hashes = self.pairs
        for offset in range(1, n_words - 1):
            hashes = hashes[:-1] * np.uint64(31) + self.pairs[offset:]
        return hashes.view(np.int64)

    def fingerprints(self, starts: Iterable[int], sizes: Iterable[int]) -> np.ndarray:
        """Compute SimHashes for a small number of windows, given their start positions and sizes in bigrams."""
        windows = zip(starts, sizes, strict=True)
        return np.array(
            [simhash(self.pairs[start : start + size]) for start, size in windows],
            np.uint64,
        )


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _SEPARATOR, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"[\pL\pM\pN]+"),
        (_IDEOGRAPH, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


class _LeakSearcher:
    """Searches texts for one batch of items, using a fingerprint index per window size and a shingle prefilter.

    The prefilter (``sieve``) is a single-hash Bloom filter. It allows a few false positives but never undercounts.
    """

    def __init__(self, items: Sequence[_BenchmarkItem], settings: LeakSettings):
        self.settings = settings
        self.items: dict[int, list[_BenchmarkItem]] = defaultdict(list)
        for item in items:
            self.items[
                settings.window_size(len(item.weights) + settings.shingle_words - 1)
            ].append(item)
        self.fewest, self.indexes = {}, {}
        for size, group in sorted(self.items.items()):
            self.fewest[size] = min(
                item.fewest_shingles(settings.min_similarity) for item in group
            )
            # If a few shingles carry most of the weight, a leak can have less overlap with its item.
            min_overlap = min(
                settings.min_similarity, self.fewest[size] / len(group[0].weights), 1
            )
            radius = (
                compute_min_radius(min_overlap, _MISS_PROBABILITY)
                if settings.radius is None
                else settings.radius
            )
            self.indexes[size] = HammingIndex(
                np.array([item.fingerprint for item in group]).view(np.uint64), radius
            )
        shingles = np.concatenate([item.shingles for item in items])
        self.sieve = np.zeros(
            1 << (_CELLS_PER_SHINGLE * len(shingles)).bit_length(), bool
        )
        self.sieve[shingles & (len(self.sieve) - 1)] = True

    def leaks(self, tokens: _TokenizedTexts) -> list[list[tuple]]:
        """For each text, return the best verified window of every leaked item."""
        leaks = [[] for _ in tokens.offsets[1:]]
        shingles = tokens.shingles(self.settings.shingle_words)
        is_hit = self.sieve.take(shingles & (len(self.sieve) - 1))
        candidates = defaultdict(lambda: defaultdict(set))
        for text_idx, size, item_idx in chain(
            self._close_windows(tokens, is_hit), self._close_short_texts(tokens, is_hit)
        ):
            candidates[text_idx][size].add(item_idx)
        for text_idx, indices_by_size in candidates.items():
            text_start, text_end = tokens.offsets[text_idx : text_idx + 2].tolist()
            text_span = slice(text_start, text_end - self.settings.shingle_words + 1)
            hits = set(shingles[text_span][is_hit[text_span]].tolist())
            for item in (
                self.items[size][item_idx]
                for size, indices in indices_by_size.items()
                for item_idx in indices
            ):
                if not hits.isdisjoint(item.shingles) and (
                    starts := self._rich_windows(item, shingles[text_span], text_start)
                ):
                    similarity, best_start, n_words = self._best_window(
                        item, tokens, starts, text_end
                    )
                    if similarity >= self.settings.min_similarity:
                        leaks[text_idx].append(
                            (item.item_id, similarity, best_start - text_start, n_words)
                        )
        return leaks

    def _close_windows(
        self, tokens: _TokenizedTexts, is_hit: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, window size, item index) for windows that pass the prefilter and are within the radius."""
        sizes = list(self.indexes)
        extra_bigrams = self.settings.shingle_words - 2
        cum_hits = counts_to_offsets(np.pad(is_hit, (0, sizes[-1] + extra_bigrams)))
        max_hits = (
            cum_hits[sizes[-1] - extra_bigrams :][: len(tokens.pairs)]
            - cum_hits[: len(tokens.pairs)]
        )
        positions = _get_covered_positions(
            np.flatnonzero(max_hits >= min(self.fewest.values())),
            sizes[-1],
            len(tokens.pairs),
        )
        bigrams = tokens.pairs[positions]
        batch_size = _FINGERPRINTS_PER_STEP // len(sizes)
        for offset in range(0, len(positions), batch_size):
            starts = positions[offset : offset + batch_size]
            text_indices = tokens.offsets.searchsorted(starts, "right") - 1
            n_remaining = tokens.offsets[text_indices + 1] - starts
            for size, fingerprints in zip(
                sizes,
                window_simhashes(bigrams[offset:], sizes, len(starts)),
                strict=True,
            ):
                is_candidate = (size < n_remaining) & (
                    cum_hits[starts + size - extra_bigrams] - cum_hits[starts]
                    >= self.fewest[size]
                )
                yield from self._close_items(
                    size, text_indices[is_candidate], fingerprints[is_candidate]
                )

    def _close_short_texts(
        self, tokens: _TokenizedTexts, is_hit: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield candidates like ``_close_windows``, but for whole texts that are shorter than the window."""
        n_bigrams = np.diff(tokens.offsets) - 1
        extra_bigrams = self.settings.shingle_words - 2
        n_hits = np.diff(np.flatnonzero(is_hit).searchsorted(tokens.offsets))
        is_short = (n_bigrams > extra_bigrams) & (n_bigrams < max(self.indexes))
        text_indices = np.flatnonzero(is_short & (n_hits >= min(self.fewest.values())))
        fingerprints = tokens.fingerprints(
            tokens.offsets[text_indices], n_bigrams[text_indices]
        )
        for size, min_shingles in self.fewest.items():
            is_candidate = (n_bigrams[text_indices] < size) & (
                n_hits[text_indices] >= min_shingles
            )
            yield from self._close_items(
                size, text_indices[is_candidate], fingerprints[is_candidate]
            )

    def _close_items(
        self, size: int, text_indices: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Look up window fingerprints in batches small enough to fit in memory even if every item matches."""
        batch_size = max(_COMPARISONS_PER_STEP // len(self.items[size]), 1)
        for offset in range(0, len(text_indices), batch_size):
            batch_text_indices = text_indices[offset : offset + batch_size].tolist()
            for query_idx, item_idx in self.indexes[size].search(
                fingerprints[offset : offset + batch_size]
            ):
                yield batch_text_indices[query_idx], size, item_idx

    def _rich_windows(
        self, item: _BenchmarkItem, shingles: np.ndarray, text_start: int
    ) -> list[int]:
        """Return the start positions, offset by ``text_start``, of windows with enough of the item's shingles."""
        cum_matches = counts_to_offsets(np.isin(shingles, item.shingles))
        width = min(len(item.shingles), len(shingles))
        is_candidate = cum_matches[width:] - cum_matches[
            :-width
        ] >= item.fewest_shingles(self.settings.min_similarity)
        return (text_start + np.flatnonzero(is_candidate)).tolist()

    def _best_window(
        self,
        item: _BenchmarkItem,
        tokens: _TokenizedTexts,
        starts: Sequence[int],
        text_end: int,
    ) -> tuple[float, int, int]:
        """Return the similarity, start and word count of the best window. Windows are truncated at ``text_end``."""
        item_words = item.words.split(" ")
        shingles = self._shingles(item_words)
        shingle_counts = Counter(shingles)
        weights = dict(zip(shingles, item.weights, strict=True))
        best = (-1.0, 0, 0)
        for start in starts:
            window = tokens.between(start, min(start + len(item_words), text_end))
            overlap = shingle_counts & Counter(self._shingles(window))
            similarity = round(
                sum(weights[shingle] * n for shingle, n in overlap.items())
                / sum(item.weights),
                12,
            )
            if similarity > best[0]:
                best = (similarity, start, len(window))
            if similarity == 1:
                break
        return best

    def _shingles(self, words: Sequence[str]) -> list[tuple[str, ...]]:
        return list(
            zip(*(words[offset:] for offset in range(self.settings.shingle_words)))
        )


def _get_covered_positions(starts: np.ndarray, size: int, end: int) -> np.ndarray:
    """Return the distinct positions before ``end`` covered by windows of ``size``. ``starts`` must be ascending."""
    window_indices, offsets = expand_group_indices(
        np.minimum(np.diff(starts, append=end), size)
    )
    return starts[window_indices] + offsets
