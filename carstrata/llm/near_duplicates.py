"""SimHash near-duplicate detection using exact, tiled comparison of fingerprints.

Exact duplicates share a fingerprint, so only distinct fingerprints are compared. They are partitioned into tiles by
population count (popcount). The Hamming distance of two fingerprints is at least their popcount difference, so only
tiles whose popcounts are within the radius are paired. Each pair is compared exhaustively with XOR and bit count,
and emits just enough edges to connect its matches. No match is missed, and neither fingerprints nor edges are ever
collected to the driver.

Comparing all tiles takes quadratic time. A corpus with more than ``max_group`` fingerprints is therefore first split
into groups that are tiled independently, such that every near-duplicate pair shares at least one group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carstrata.llm.buffers import as_bytes
from carstrata.llm.documents import document_key, to_keyed_rows, text_or_empty
from carstrata.llm.simhash import simhash
from carstrata.operators.components import to_star_edges, find_component_roots
from carstrata.operators.joins import skewed_join
from carstrata.session import get_shuffle_partitions
from carstrata.shipping import ship_package
from carstrata.storage.scratch import materialize

_HASH_SEED = 42
_COMPARISONS_PER_STEP = 65_536
_MAX_PENDING_LINKS = 500_000


@dataclass(frozen=True)
class SimHashSettings:
    """Texts are near duplicates if the fingerprints of their word shingles differ in at most ``radius`` bits.

    ``tile_size`` and ``max_group`` are fingerprint counts. They control partitioning and never affect the result.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_size: int = 16_384
    max_group: int = 1_000_000


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, its ``fingerprint`` as a signed integer, and its group's ``component_id``.

    A group is a connected component of near duplicates, identified by its smallest id, which is null only if all
    its ids are null. Null texts and texts with no words have fingerprint zero. Duplicate rows are preserved.
    """
    fingerprinted = _fingerprint_documents(documents, settings)
    members = materialize(_assign_components(fingerprinted, settings))
    component_ids = materialize(
        members.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
    )
    component_lookup = materialize(
        skewed_join(members.drop("key"), component_ids, ["root"]).drop("root")
    )
    labelled = skewed_join(
        fingerprinted.select("key.doc_id", "fingerprint"),
        component_lookup,
        ["fingerprint"],
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per ``find_near_duplicate_groups`` group: the one with the smallest id, even if it is duplicated."""
    members = _assign_components(_fingerprint_documents(documents, settings), settings)
    min_keys = members.groupBy("root").agg(F.min("key").alias("key"))
    return (
        to_keyed_rows(documents, "text")
        .dropDuplicates(["key"])
        .join(min_keys, "key", "left_semi")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct ``fingerprint`` values, with the same components as all matching pairs."""
    spark = fingerprints.sparkSession
    ship_package(spark)
    tiles = materialize(_build_tiles(fingerprints, settings))
    tile_keys = tiles.select("group", "n_ones", "tile")
    candidate_popcount = F.explode(
        F.sequence("n_ones", F.col("n_ones") + settings.radius)
    ).alias("n_ones")
    tile_pairs = (
        tile_keys.select("group", candidate_popcount, F.col("tile").alias("low"))
        .join(tile_keys.withColumnRenamed("tile", "high"), ["group", "n_ones"])
        .filter(F.col("low") <= F.col("high"))
    )
    tile_fingerprints = tiles.select("tile", "fingerprints")
    joined_pairs = (
        tile_pairs.join(tile_fingerprints.toDF("low", "left"), "low")
        # Tiles are cheap to shuffle but expensive to compare, so data size must not determine the task count.
        .repartition(get_shuffle_partitions(spark), "high").join(
            tile_fingerprints.toDF("high", "right"), "high"
        )
    )
    return joined_pairs.select("left", "right").mapInArrow(
        partial(_link_tiles, settings.radius), "a bigint, b bigint"
    )


def _fingerprint_documents(
    documents: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Compute each row's ``key`` and ``fingerprint``, materialized so that the texts are read only once."""
    ship_package(documents.sparkSession)

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        hashes = np.array(
            [
                _fingerprint_text(text, settings.shingle_words)
                for text in as_bytes(texts)
            ],
            np.uint64,
        )
        return pa.array(hashes.view(np.int64))

    return materialize(
        documents.select(
            document_key("text"), fingerprint_udf(text_or_empty()).alias("fingerprint")
        )
    )


def _fingerprint_text(text: bytes, shingle_words: int) -> np.uint64:
    """Compute a SimHash with ASCII-only lower-casing and splitting. A text shorter than a shingle is one shingle."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return simhash(
        np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    )


def _assign_components(
    fingerprinted: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``key`` and its component's ``root`` fingerprint."""
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = find_component_roots(find_near_duplicate_edges(distinct, settings)).toDF(
        "fingerprint", "root"
    )
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _build_tiles(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Partition fingerprints by ``group`` and popcount ``n_ones`` into tiles of up to roughly ``tile_size``."""
    fingerprint = F.col("fingerprint")
    group_keys = [
        F.struct(
            F.lit(mask_index).alias("mask"),
            fingerprint.bitwiseAND(F.lit(mask)).alias("bits"),
        )
        for mask_index, mask in enumerate(
            _build_group_masks(fingerprints.count(), settings)
        )
    ]
    members = fingerprints.select(
        fingerprint,
        F.bit_count(fingerprint).alias("n_ones"),
        F.explode(F.array(group_keys)).alias("group"),
    )
    tile_counts = members.groupBy("group", "n_ones").agg(
        F.ceil(F.count("*") / settings.tile_size).alias("n_tiles")
    )
    tile_key = F.struct(
        "group", "n_ones", F.pmod(F.xxhash64(fingerprint), "n_tiles").alias("number")
    )
    return (
        skewed_join(members, materialize(tile_counts), ["group", "n_ones"])
        .groupBy("group", "n_ones", tile_key.alias("tile"))
        .agg(F.collect_list(fingerprint).alias("fingerprints"))
    )


def _build_group_masks(n_fingerprints: int, settings: SimHashSettings) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius are equal under at least one mask.

    With the bits split into ``radius + k`` blocks, at least k blocks must match, so each combination of k blocks is
    a mask. Uses the smallest k that makes the groups small enough; k = 0 puts all fingerprints in one group.
    """
    radius, k = settings.radius, 0
    while n_fingerprints > settings.max_group * 2 ** (64 * k // max(radius + k, 1)):
        k += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, radius + k))
        for block in range(radius + k)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _compare_tiles(
                left.values.to_numpy().view(np.uint64),
                right.values.to_numpy().view(np.uint64),
                radius,
            )
            for left, right in zip(batch["left"], batch["right"], strict=True)
        ]
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1).view(np.int64)), ["a", "b"]
        )


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Find pairs within ``radius`` across two tiles, reduced to fewer edges than the tiles have fingerprints."""
    edges = [np.empty((2, 0), np.uint64)]
    n_pending = 0
    n_rows = max(1, _COMPARISONS_PER_STEP // len(right))
    for start in range(0, len(left), n_rows):
        distances = np.bitwise_count(left[start : start + n_rows, None] ^ right)
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            edges.append(np.stack([left[start + rows], right[columns]]))
            n_pending += len(rows)
        if n_pending > _MAX_PENDING_LINKS:
            edges = [to_star_edges(np.concatenate(edges, axis=1))]
            n_pending = 0
    return to_star_edges(np.concatenate(edges, axis=1))
