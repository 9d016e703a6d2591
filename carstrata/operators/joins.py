"""Join helpers for skewed keys and for inputs of very different sizes."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carstrata.session import can_broadcast, estimate_size_bytes, get_shuffle_partitions

# At 8 bytes each, this many ids are safe to broadcast.
MAX_BROADCAST_IDS = 4_000_000
# Prefiltering costs two extra scans of the batch, so it is only worthwhile for a table this many times larger.
_PREFILTER_SIZE_RATIO = 8

# A key is hot if its join output exceeds this many rows. It is then salted into buckets of about this size.
HOT_KEY_ROWS = 50_000
# Caps the hot key broadcast. Any remaining key has under 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# At this rate, a hot key appears in the sample about 100 times.
_SAMPLE_RATE = 100 / HOT_KEY_ROWS

# Up to this many matches per row, a join task's input size is a good proxy for its cost.
_FANOUT_THRESHOLD = 16
# Above this many partitions, Spark records only the average size for most shuffle blocks.
_MAX_MEASURED_PARTITIONS = 2000

# This much compressed input expands to about 40 MB in a shuffle and 100 MB in memory.
SOURCE_BYTES_PER_PARTITION = 8 * 2**20
_MAX_PARTITIONS = 20_000
# The optimizer's estimate for a DataFrame of unknown size is far above this.
_UNKNOWN_SIZE_BYTES = 2**50

_HASH_RANGE = 2**32
_GOLDEN_RATIO_STEP = round(_HASH_RANGE * (5**0.5 - 1) / 2)


def salt(n_parts: Column) -> Column:
    """Return a uniformly distributed salt in ``[0, n_parts)`` that is stable across task retries.

    The salt is derived from the row's hash and partition id. Golden ratio offsets keep partitions far apart
    in the hash range, so even exact duplicates are spread out.
    """
    row_hash = F.pmod(
        F.hash("*") + F.spark_partition_id() * _GOLDEN_RATIO_STEP, F.lit(_HASH_RANGE)
    )
    return F.floor(row_hash / _HASH_RANGE * n_parts)


def left_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], matched: str
) -> DataFrame:
    """Left join on ``key`` and flag matched rows in a boolean column named by ``matched``."""
    joined = left.join(right.withColumn(matched, F.lit(True)), list(key), "left")
    return joined.withColumn(matched, F.isnotnull(matched))


def skewed_left_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], matched: str
) -> DataFrame:
    """Return the same rows as ``left_join``, without sending all rows of a hot key to a single task.

    If the right side fits the session's broadcast threshold, it is broadcast to avoid a shuffle. Otherwise both
    sides are sampled for hot keys. Each side salts a hot key's rows into buckets and replicates them once per bucket
    of the other side, so every pair is joined in exactly one task. Adaptive query execution (AQE) alone isn't enough:
    it never splits the right side of a left join, and it detects skew by input bytes rather than output rows.
    """
    if can_broadcast(right):
        return left_join(left, F.broadcast(right), key, matched)
    right = right.filter(reduce(and_, map(F.isnotnull, key)))
    hot_keys = _find_skewed_keys(left, right, key)
    if hot_keys is None:
        return left_join(left, right, key, matched)
    salt_cols = ("_left_part", "_right_part")
    salted_left = _add_salt(left, hot_keys, key, cut="_left_part", repeat="_right_part")
    salted_right = _add_salt(
        right, hot_keys, key, cut="_right_part", repeat="_left_part"
    ).drop("_is_repeated")
    joined = left_join(salted_left, salted_right, [*key, *salt_cols], matched)
    # Left rows are replicated only for keys present on the right, so unmatched replicas can safely be dropped.
    return joined.filter(F.col(matched) | ~F.col("_is_repeated")).drop(
        *salt_cols, "_is_repeated"
    )


def skewed_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join with the same skew handling as ``skewed_left_join``."""
    return (
        skewed_left_join(left, right, key, "_is_matched")
        .filter("_is_matched")
        .drop("_is_matched")
    )


def has_high_fanout(table: DataFrame, key: Sequence[str]) -> bool:
    """Return whether a join to the table may exceed the fan-out threshold. Only key hashes are shuffled."""
    key_counts = table.dropna(subset=list(key)).groupBy(F.hash(*key)).count()
    return not key_counts.filter(F.col("count") > _FANOUT_THRESHOLD).isEmpty()


def exceeds_skew_detection_limit(spark: SparkSession) -> bool:
    """Return whether the session has too many shuffle partitions for AQE to detect a skewed one."""
    return get_shuffle_partitions(spark) > _MAX_MEASURED_PARTITIONS


def join_settings(rows: DataFrame) -> dict[str, str]:
    """Return session settings that scale a shuffle join's partition count with the input size.

    They also enable a shuffled hash join if the other side's partitions are small, which avoids sorting and spilling.
    """
    spark = rows.sparkSession
    n_bytes = estimate_size_bytes(rows)
    n_partitions = (
        min(n_bytes // SOURCE_BYTES_PER_PARTITION, _MAX_PARTITIONS)
        if n_bytes < _UNKNOWN_SIZE_BYTES
        else 0
    )
    advisory_size = (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) or "64m"
    )
    return {
        "spark.sql.shuffle.partitions": str(
            max(get_shuffle_partitions(spark), n_partitions)
        ),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
    }


def should_prefilter(table: DataFrame, batch: DataFrame) -> bool:
    """Return whether ``prefilter_by_batch_ids`` may be worthwhile, using size estimates without scanning either input."""
    return estimate_size_bytes(table) >= _PREFILTER_SIZE_RATIO * estimate_size_bytes(
        batch
    )


def prefilter_by_batch_ids(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter the table to the batch's ``id`` values if they can be broadcast and the table is much larger.

    A micro-batch is usually much smaller than the table it is joined to. Filtering during the scan avoids
    shuffling the whole table for every batch, and doesn't change the matches of a join on id.
    """
    if not should_prefilter(table, batch) or batch.count() > MAX_BROADCAST_IDS:
        return table
    return table.join(F.broadcast(batch.select("id").distinct()), "id", "left_semi")


def build_lookup_table(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a DataFrame with skewed keys.

    AQE splits a skewed partition across tasks, but only if both sides of the join come directly from
    a shuffle. After a plain ``groupBy(keys)`` the join would reuse that partitioning and leave the
    hot key in one task. Grouping by a struct of the keys prevents the reuse.
    """
    return (
        rows.groupBy(F.struct(*keys).alias("_key"))
        .agg(*aggregates)
        .select("_key.*", "*")
        .drop("_key")
    )


def compare_row_counts(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per value of ``key``, including null, with one count column named after each table.

    Useful for reconciling two copies of the same data, or a table before and after a restart.
    """
    unioned = reduce(
        DataFrame.union,
        (df.select(key, F.lit(name).alias("_table")) for name, df in tables.items()),
    )
    return build_lookup_table(
        unioned,
        [key],
        *(F.count_if(F.col("_table") == name).alias(name) for name in tables),
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    """Return each ``_hot_key`` with its salt bucket counts, ``_left_parts`` and ``_right_parts``, or None if no key is hot.

    Sampling only affects load balancing. The result is collected once, so both sides and all retries agree.
    """
    spark = left.sparkSession

    def sample_keys(rows: DataFrame, side: str) -> DataFrame:
        return (
            rows.select(*key)
            .sample(_SAMPLE_RATE, seed=0)
            .withColumn("_side", F.lit(side))
        )

    def estimate_row_count(side: str) -> Column:
        # Any key may be sampled once by chance, so ignore its first occurrence.
        return F.greatest(
            (F.count_if(F.col("_side") == side) - 1) / _SAMPLE_RATE, F.lit(1)
        )

    def get_bucket_count(rows: Column) -> Column:
        return F.least(
            F.ceil(rows / HOT_KEY_ROWS), F.lit(get_shuffle_partitions(spark))
        ).cast("int")

    n_joined = F.col("n_left") * F.col("n_right")
    hot_keys = (
        sample_keys(left, "left")
        .union(sample_keys(right, "right"))
        .groupBy(F.struct(*key).alias("_hot_key"))
        .agg(
            estimate_row_count("left").alias("n_left"),
            estimate_row_count("right").alias("n_right"),
        )
        .filter(n_joined > HOT_KEY_ROWS)
        .orderBy(n_joined.desc())
        .limit(MAX_HOT_KEYS)
        .withColumn("_right_parts", get_bucket_count(F.col("n_right")))
        .select(
            "_hot_key",
            get_bucket_count(n_joined / F.col("_right_parts")).alias("_left_parts"),
            "_right_parts",
        )
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _add_salt(
    rows: DataFrame, hot_keys: DataFrame, key: Sequence[str], cut: str, repeat: str
) -> DataFrame:
    """Salt hot key rows in column ``cut`` and replicate them for every salt in ``repeat``. Other keys get salt 0."""
    n_buckets = F.col(f"{cut}s")
    n_replicas = F.coalesce(f"{repeat}s", F.lit(1))
    return (
        # Struct comparison treats null fields as equal, so skewed null keys are salted too.
        rows.join(F.broadcast(hot_keys), F.struct(*key) == F.col("_hot_key"), "left")
        .withColumn(
            cut, F.when(n_buckets > 1, salt(n_buckets).cast("int")).otherwise(0)
        )
        .withColumn(repeat, F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumn("_is_repeated", n_replicas > 1)
        .drop(*hot_keys.columns)
    )
