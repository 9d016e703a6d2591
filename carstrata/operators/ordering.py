"""Window functions over a global ordering, without moving the whole table to a single partition.

Boundary keys from a small sample split the sort order into similarly sized ranges, one per shuffle partition.
Each range is its own window partition and receives only the state it needs from preceding ranges.
Sampling affects load balancing, never the result.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carstrata.operators.joins import salt
from carstrata.session import get_shuffle_partitions

_SAMPLES_PER_RANGE = 64
# Once all cores are busy, extra tasks only help if each still processes this many rows.
_MIN_ROWS_PER_TASK = 500_000
# Hash partitioning may put several ranges in one task, so size each range at a fraction of a task's rows.
_RANGES_PER_TASK = 4


class _RangePartitioner:
    """Splits an ascending sort order into ranges, using ``boundaries`` as inclusive upper bounds.

    The boundaries are computed once, so they are consistent across tasks and retries.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str], n_rows: int):
        self.key = F.struct(*order).alias("_key")
        sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(rows.sparkSession)
        sample = (
            rows.select(*order)
            .sample(min(1.0, sample_size / max(n_rows, 1)), seed=0)
            .select(self.key)
        )
        sorted_keys = F.sort_array(F.collect_list("_key"))
        boundaries = F.array_distinct(
            F.filter(
                sorted_keys,
                lambda key, i: i % _SAMPLES_PER_RANGE == _SAMPLES_PER_RANGE // 2,
            )
        )
        boundary_table = sample.agg(boundaries.alias("boundaries")).toArrow()
        self.n_boundaries = len(boundary_table["boundaries"][0])
        self.boundaries = _as_scalar_column(rows.sparkSession, boundary_table)

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add each row's sort key (``_key``) and range index (``_range``)."""
        return _assign_ranges(
            rows.select("*", self.key), self.boundaries, self.n_boundaries
        )


def with_global_rank(
    rows: DataFrame,
    order: Sequence[str],
    rank_col: str = "rank",
    n_rows: int | None = None,
) -> DataFrame:
    """Sort by ``order`` (ascending, nulls first) and add a global rank. Pass ``n_rows`` to skip a count.

    Ties share a rank: 1 plus the number of preceding rows. A hot key always becomes a range boundary.
    Each boundary gets a dedicated slot in which all rows have the same rank, so those rows can be
    salted across many tasks.
    """
    spark = rows.sparkSession
    n_rows = rows.count() if n_rows is None else n_rows
    partitioner = _RangePartitioner(rows, order, n_rows)
    is_boundary = F.get(partitioner.boundaries, "_range").eqNullSafe(F.col("_key"))
    with_slots = (
        partitioner.locate(rows)
        .withColumn("_slot", 2 * F.col("_range") + is_boundary.cast("int"))
        .drop("_key")
    )

    slot_sizes = dict(with_slots.groupBy("_slot").count().collect())
    starts = accumulate(
        (slot_sizes.get(slot, 0) for slot in range(2 * partitioner.n_boundaries + 1)),
        initial=0,
    )
    slot_offsets = _as_scalar_column(spark, pa.table({"starts": [list(starts)]}))
    slot = F.col("_slot")
    slot_salt = F.when(
        slot % 2 == 1, salt(slot_offsets[slot + 1] - slot_offsets[slot])
    ).otherwise(0)

    # Tasks get consecutive, equally sized ranges, so one shuffle serves both the window and the final sort.
    n_tasks = min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK),
    )
    partition_id = F.floor(
        (slot_offsets[slot] + slot_salt) / (sum(slot_sizes.values()) // n_tasks + 1)
    ).cast("int")
    return (
        with_slots.withColumn("_task", partition_id)
        .repartitionById(n_tasks, "_task")
        .withColumn(
            rank_col,
            slot_offsets[slot]
            + F.rank().over(Window.partitionBy("_task", "_slot").orderBy(*order)),
        )
        .sortWithinPartitions("_task", "_slot", *order)
        .select(*rows.columns, rank_col)
    )


def with_previous(
    rows: DataFrame,
    order: Sequence[str],
    columns: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` and ``columns`` values, null for the first row.

    Rows must be unique on ``order``. To lag within groups, put the group key first in ``order`` and compare
    it with the key in ``previous``; large groups are then split across ranges like any other rows.
    ``sample_from`` is an optional subset of the rows that is cheaper to scan, used to sample the boundaries.
    """
    sample_source = rows if sample_from is None else sample_from
    partitioner = _RangePartitioner(
        sample_source, list(dict.fromkeys([*order, *columns])), sample_source.count()
    )
    lag_in_range = F.lag(partitioner.key).over(
        Window.partitionBy("_range").orderBy(*order)
    )
    # For the first row of a range, the previous row is the upper boundary of the preceding range.
    previous = F.coalesce(
        lag_in_range, F.get(partitioner.boundaries, F.col("_range") - 1)
    )
    return partitioner.locate(rows).select(*rows.columns, previous.alias("previous"))


def forward_fill(
    rows: DataFrame, group_col: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and add ``known``, a struct of ``columns`` forward-filled within each group.

    Rows in a group that tie on ``order`` must be exact duplicates, and ``group_col`` must not be null. Only large
    groups are split into ranges. Deduplication and filling share a single shuffle and sort.
    """
    n_rows = rows.count()
    n_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    with_ranges = _assign_group_ranges(
        rows, group_col, order, range_rows=n_rows / (n_tasks * _RANGES_PER_TASK)
    )

    # Values to carry into the next range, with one row per range of a large group.
    last_values = [
        F.max_by(name, F.when(F.isnotnull(name), F.col("_key"))).alias(name)
        for name in columns
    ]
    group_window = Window.partitionBy(group_col).orderBy("_range")
    carry_values = F.struct(
        *(
            F.last(name, ignorenulls=True).over(group_window).alias(name)
            for name in columns
        )
    )
    carry_over = (
        with_ranges.filter(F.isnotnull("_boundaries"))
        .groupBy(group_col, "_range")
        .agg(*last_values)
        .select(
            group_col,
            (F.col("_range") + 1).alias("_range"),
            carry_values.alias("_carried"),
        )
    )

    # Order by all columns so that only exact duplicates share a rank.
    other_cols = [name for name in rows.columns if name not in (group_col, *order)]
    window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order, *other_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_duplicate = F.row_number().over(window) > F.rank().over(window)
    last_in_range = F.struct(
        *(F.last(name, ignorenulls=True).over(window).alias(name) for name in columns)
    )
    filled_cols = [
        F.coalesce(F.col("_in_range")[name], F.col("_carried")[name]).alias(name)
        for name in columns
    ]
    return (
        with_ranges.select(*rows.columns, "_range")
        .repartition(n_tasks, group_col, "_range")
        .withColumns({"_is_copy": is_duplicate, "_in_range": last_in_range})
        .filter(~F.col("_is_copy"))
        .join(F.broadcast(carry_over), [group_col, "_range"], "left")
        .select(*rows.columns, F.struct(*filled_cols).alias("known"))
    )


def _assign_group_ranges(
    rows: DataFrame, group_col: str, order: Sequence[str], range_rows: float
) -> DataFrame:
    """Add each row's ``_key``, its ``_range`` within its group, and the group's ``_boundaries`` (null for small groups).

    Boundaries are about ``range_rows`` rows apart. They are computed once, so all tasks and retries agree.
    """
    keyed = rows.withColumn("_key", F.struct(*order))
    sample = keyed.select(group_col, "_key").sample(
        _SAMPLES_PER_RANGE / max(range_rows, _SAMPLES_PER_RANGE), seed=0
    )
    sorted_keys = F.sort_array(F.collect_list("_key"))
    boundaries = F.array_distinct(
        F.filter(sorted_keys, lambda key, i: (i + 1) % _SAMPLES_PER_RANGE == 0)
    )
    boundary_table = (
        sample.groupBy(group_col)
        .agg(boundaries.alias("_boundaries"))
        .filter(F.size("_boundaries") > 0)
        .toArrow()
    )
    with_boundaries = keyed.join(
        F.broadcast(rows.sparkSession.createDataFrame(boundary_table)),
        group_col,
        "left",
    )
    return _assign_ranges(
        with_boundaries,
        F.col("_boundaries"),
        max(map(len, boundary_table["_boundaries"]), default=0),
    )


def _assign_ranges(df: DataFrame, boundaries: Column, max_boundaries: int) -> DataFrame:
    """Add ``_range``, the number of boundaries below each row's ``_key``, using binary search."""
    with_ranges = df.withColumn("_range", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_range = F.col("_range") + 2**bit
        exceeds_boundary = F.get(boundaries, candidate_range - 1) < F.col("_key")
        with_ranges = with_ranges.withColumn(
            "_range",
            F.when(exceeds_boundary, candidate_range).otherwise(F.col("_range")),
        )
    return with_ranges


def _as_scalar_column(spark: SparkSession, table: pa.Table) -> Column:
    """Wrap a single-value table in a scalar subquery, so a long array isn't inlined throughout the plan like a literal."""
    return spark.createDataFrame(table).scalar()
