"""Exact quantiles per group, for groups too large to sort in one task.

A group's values are counted per coarse band, which shows the band that each wanted position falls in. The values
of those bands are counted per fine band in the same way, and only the distinct values of the fine bands that remain
are sorted. Whatever the data, no window has more than ten million rows: that is more than there are coarse bands,
fine bands in a coarse one, or doubles in a fine one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sums
from carstrata.storage.scratch import materialize

# How much of the natural logarithm a coarse and a fine band span, which is about that share of their values' size.
_BUCKET_WIDTHS = (1e-3, 1e-9)
# Below the logarithm of the smallest double.
_MIN_LOG = -746


def compute_order_statistics(
    values: DataFrame, groups: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Per group, its number of values ``n`` and the values at the given positions of their ascending order.

    ``values`` has the non-null group columns, a finite ``value`` and its ``weight``: how many times it
    occurs. ``positions`` maps each result column to an expression in ``n``, counted from 1.
    """
    distinct = materialize(values.groupBy(*groups, "value").agg(*sums("weight")))
    candidates = distinct.withColumns(
        {"n": F.lit(None).cast("bigint"), "n_below": F.lit(0).cast("bigint")}
    )
    for width in _BUCKET_WIDTHS:
        candidates = _filter_target_buckets(
            candidates.withColumn("band", _bucket_id(width)), groups, positions
        )
    last_position = F.col("n_below") + F.sum("weight").over(
        Window.partitionBy(*groups, "n_below").orderBy("value")
    )
    picks = [
        F.min(F.when(F.col("last_position") >= position, F.col("value"))).alias(name)
        for name, position in positions.items()
    ]
    return (
        candidates.withColumn("last_position", last_position)
        .groupBy(*groups)
        .agg(F.max("n").alias("n"), *picks)
    )


def _filter_target_buckets(
    candidates: DataFrame, groups: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """The candidates whose ``band`` holds one of the positions.

    Candidates come in unbroken stretches of their group's order, each known by ``n_below``: the number of values
    before it. At first the whole group is one stretch and ``n`` is unknown; in the result each band is one.
    """
    stretch = [*groups, "n_below"]
    within = Window.partitionBy(*stretch)
    in_band = F.col("in_band")
    bands = (
        candidates.groupBy(*stretch, "band")
        .agg(F.sum("weight").alias("in_band"), F.max("n").alias("n"))
        .withColumn("n", F.coalesce("n", F.sum(in_band).over(within)))
        .withColumn(
            "below_band",
            F.col("n_below") + F.sum(in_band).over(within.orderBy("band")) - in_band,
        )
    )
    holds = [
        (position - F.col("below_band")).between(1, in_band)
        for position in positions.values()
    ]
    # Once stored, the few wanted bands are known to be small, so the candidates meet them without a shuffle.
    kept = candidates.drop("n").join(
        materialize(bands.filter(reduce(or_, holds))), [*stretch, "band"]
    )
    return kept.select(
        *groups, "value", "weight", "n", F.col("below_band").alias("n_below")
    )


def _bucket_id(width: float) -> Column:
    """A number that never falls as ``value`` rises."""
    steps_from_zero = F.ceil((F.ln(F.abs("value")) - _MIN_LOG) / width)
    return F.zeroifnull(
        F.when(F.col("value") < 0, -steps_from_zero).otherwise(steps_from_zero)
    )
