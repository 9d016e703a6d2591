"""Exact nearest neighbour search between two large sets of points.

The space is partitioned into tiles using a sample of the targets. The distance to a nearby sampled target bounds each
query's search radius, so the query is routed only to the few tiles whose bounding boxes are within that radius. Each
tile is searched with a k-d tree, in batches of queries. Sampling only affects load balancing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carstrata.operators.joins import skewed_join
from carstrata.shipping import ship_package
from carstrata.storage.scratch import materialize

_SAMPLES_PER_TILE = 32
# Caps the broadcast size. Once this limit is reached, tiles grow beyond the requested size.
_MAX_TILES = 2**14
_QUERY_BATCH_SIZE = 4096
_NEIGHBOUR_SCHEMA = "point array<double>, neighbour bigint, distance double"


def find_nearest_neighbours(
    queries: DataFrame, targets: DataFrame, tolerance: float, tile_size: int = 65_536
) -> DataFrame:
    """Return each query's ``id``, nearest ``neighbour`` and ``distance``, given ``(id, point)`` inputs.

    Coordinates must be finite. Ties within ``tolerance`` of the minimum Euclidean distance are broken by smallest id.
    The result is empty if there are no targets. Points on both sides are deduplicated before the search.
    """
    spark = queries.sparkSession
    ship_package(spark)
    unique_targets = materialize(
        targets.groupBy("point").agg(F.min("id").alias("neighbour"))
    )
    if unique_targets.isEmpty():
        candidates = spark.createDataFrame([], _NEIGHBOUR_SCHEMA)
    else:
        tiled_targets, tiled_queries = _assign_tiles(
            queries.select("point").distinct(), unique_targets, tolerance, tile_size
        )
        candidates = _search_tiles(tiled_queries, tiled_targets, tolerance, tile_size)
    is_nearest = (
        F.col("distance")
        <= F.min("distance").over(Window.partitionBy("point")) + tolerance
    )
    nearest = (
        candidates.withColumn("is_nearest", is_nearest)
        .filter("is_nearest")
        .groupBy("point")
        .agg(
            F.min("neighbour").alias("neighbour"),
            F.min_by("distance", "neighbour").alias("distance"),
        )
    )
    return skewed_join(queries, materialize(nearest), ["point"]).select(
        "id", "neighbour", "distance"
    )


class _KDTree:
    """A complete k-d tree over bounding boxes that each contain a target. A point is a zero-size box."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray):
        self.depth = (len(lows) - 1).bit_length()
        centres = (lows + highs) / 2
        self.leaves = np.resize(np.arange(len(lows)), 2**self.depth)
        for level in range(self.depth):
            nodes = self.leaves.reshape(2**level, -1)
            split_axes = np.ptp(centres[nodes], axis=1).argmax(axis=1)
            split_order = np.argpartition(
                centres[nodes, split_axes[:, None]], nodes.shape[1] // 2, axis=1
            )
            self.leaves = np.take_along_axis(nodes, split_order, axis=1).ravel()
        self._levels = [(lows[self.leaves], highs[self.leaves])]
        for _ in range(self.depth):
            low, high = self._levels[0]
            self._levels.insert(
                0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]))
            )

    def leaves_near(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf, found by greedily descending to the nearer child."""
        node = np.zeros(len(points), np.intp)
        for level in range(1, self.depth + 1):
            node = 2 * node + (
                self._gap(level, 2 * node + 1, points)
                < self._gap(level, 2 * node, points)
            )
        return node

    def reach(self, leaves: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return an upper bound on the distance from each point to a target in its leaf."""
        lows, highs = (corners.take(leaves, axis=0) for corners in self._levels[-1])
        return _euclidean_norms(np.maximum(points - lows, highs - points))

    def contenders(
        self, points: np.ndarray, bounds: np.ndarray, tolerance: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield point indices, box indices and distances for the boxes that may contain each point's nearest target.

        ``bounds`` holds upper bounds on the nearest-target distances and is tightened in place during traversal.
        """
        for start in range(0, len(points), _QUERY_BATCH_SIZE):
            point_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(points)))
            node = np.zeros_like(point_idx)
            for level in range(self.depth + 1):
                if level:
                    point_idx = point_idx.repeat(2)
                    node = (2 * node[:, None] + [0, 1]).ravel()
                coords = points.take(point_idx, axis=0)
                np.minimum.at(
                    bounds, point_idx, self.reach(node << self.depth - level, coords)
                )
                distances = self._gap(level, node, coords)
                is_candidate = distances <= bounds[point_idx] + tolerance
                point_idx = point_idx[is_candidate]
                node = node[is_candidate]
                distances = distances[is_candidate]
            # Deduplicate, because padding the tree puts some boxes in two leaves.
            _, unique_idx = np.unique(
                point_idx * len(self.leaves) + self.leaves[node], return_index=True
            )
            yield point_idx[unique_idx], self.leaves[node[unique_idx]], distances[
                unique_idx
            ]

    def _gap(self, level: int, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        lows, highs = (corners.take(nodes, axis=0) for corners in self._levels[level])
        return _euclidean_norms(points - np.minimum(np.maximum(points, lows), highs))


def _assign_tiles(
    queries: DataFrame, targets: DataFrame, tolerance: float, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the targets with their ``tile``, and the queries replicated once per candidate tile."""
    sc = targets.sparkSession.sparkContext
    n_targets = targets.count()
    n_samples = _SAMPLES_PER_TILE * min(
        2 ** ((n_targets - 1) // tile_size).bit_length(), _MAX_TILES
    )
    sample_df = (
        targets.sample(min(1.0, 2 * n_samples / n_targets), seed=0)
        .orderBy(F.xxhash64("point"))
        .limit(n_samples)
    )
    sample = _points_to_numpy(sample_df.toArrow()["point"])
    sample_tree = sc.broadcast(_KDTree(sample, sample))

    @F.arrow_udf("bigint")
    def get_tile_id(points: pa.Array) -> pa.Array:
        return pa.array(
            sample_tree.value.leaves_near(_points_to_numpy(points)) // _SAMPLES_PER_TILE
        )

    tiled_targets = materialize(targets.withColumn("tile", get_tile_id("point")))
    low, high = (
        F.array([agg_fn(F.col("point")[i]) for i in range(sample.shape[1])])
        for agg_fn in (F.min, F.max)
    )
    boxes = (
        tiled_targets.groupBy("tile")
        .agg(low.alias("low"), high.alias("high"))
        .toArrow()
    )
    tile_ids = boxes["tile"].to_numpy()
    tile_tree = sc.broadcast(
        _KDTree(_points_to_numpy(boxes["low"]), _points_to_numpy(boxes["high"]))
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points_to_numpy(batch["point"])
            bounds = sample_tree.value.reach(
                sample_tree.value.leaves_near(points), points
            )
            for query_idx, box_idx, _ in tile_tree.value.contenders(
                points, bounds, tolerance
            ):
                yield pa.record_batch(
                    {"point": batch["point"].take(query_idx), "tile": tile_ids[box_idx]}
                )

    return tiled_targets, materialize(
        queries.mapInArrow(route_queries, "point array<double>, tile bigint")
    )


def _search_tiles(
    tiled_queries: DataFrame, tiled_targets: DataFrame, tolerance: float, tile_size: int
) -> DataFrame:
    """Find the nearest targets for each query and tile. Tiles with many queries are replicated across tasks."""

    def search_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
        candidates = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        if queries.num_rows:
            points = _points_to_numpy(queries["point"])
            tree = _KDTree(*[_points_to_numpy(targets["point"])] * 2)
            candidates += tree.contenders(
                points, tree.reach(tree.leaves_near(points), points), tolerance
            )
        query_idx, target_idx, distances = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        columns = [
            queries["point"].take(query_idx),
            targets["neighbour"].take(target_idx),
            distances,
        ]
        return pa.table(columns, names=["point", "neighbour", "distance"])

    bucket_counts = F.broadcast(
        tiled_queries.groupBy("tile").agg(
            F.ceil(F.count("*") / tile_size).alias("n_parts")
        )
    )
    query_salt = F.pmod(F.xxhash64("point"), "n_parts") + 1
    all_salts = F.explode(F.sequence(F.lit(1), "n_parts"))
    salted = (
        tiled_queries.join(bucket_counts, "tile")
        .withColumn("part", query_salt)
        .drop("n_parts")
    )
    replicated = (
        tiled_targets.join(bucket_counts, "tile")
        .withColumn("part", all_salts)
        .drop("n_parts")
    )
    return (
        salted.groupBy("tile", "part")
        .cogroup(replicated.groupBy("tile", "part"))
        .applyInArrow(search_tile, _NEIGHBOUR_SCHEMA)
    )


def _points_to_numpy(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def _euclidean_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(coordinates * coordinates for coordinates in vectors.T))
