"""Common aggregation helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sums(*col_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows in a group that match the condition; 0 if none match."""
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def weighted_mean(value: Column, weight_col: str) -> Column:
    """Compute the mean of the non-null values, weighted by ``weight_col``."""
    return F.try_divide(
        F.sum(value * F.col(weight_col)), sum_if(value.isNotNull(), weight_col)
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return ``value_col`` from the row with the highest ``count_col``, breaking ties by the smallest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]
