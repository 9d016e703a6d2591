"""Checks on the columns, makes and fuel types of landed records."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.aggregates import most_frequent, sum_if, weighted_mean
from carstrata.functions.classify import FUEL_TYPES, fuel_type
from carstrata.functions.text import normalize_name_nfc
from carstrata.operators.joins import build_lookup_table
from carstrata.operators.rules import filter_valid_rows
from carstrata.schemas import FEED_TYPES


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each feed column: null and exact distinct counts, min/max/mean for measures, and max length for strings.

    Each column is scanned separately, which adds up to one full table scan, and only distinct values are shuffled.
    """
    value = F.col("value")
    count_exprs = [
        F.zeroifnull(F.sum("count")).alias("n_rows"),
        F.zeroifnull(sum_if(value.isNull(), "count")).alias("n_null"),
        F.count(value).alias("n_distinct"),
    ]
    stats_by_type = {
        "double": [
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            weighted_mean(value, "count").alias("mean_value"),
        ],
        "string": [F.max(F.length(value)).alias("max_length")],
    }
    profiles = [
        records.groupBy(F.col(name).alias("value"))
        .count()
        .agg(
            F.lit(name).alias("column_name"),
            *count_exprs,
            *stats_by_type.get(data_type, [])
        )
        for name, data_type in FEED_TYPES.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), profiles
    ).select(
        "column_name",
        "n_rows",
        "n_null",
        "n_distinct",
        "min_value",
        "max_value",
        "mean_value",
        "max_length",
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Map each spelling of a make in the valid records to that make's most frequent spelling.

    Spellings belong to the same make if they differ only in leading or trailing spaces, case or Unicode composition.
    """
    spellings = (
        filter_valid_rows(records)
        .groupBy("marca")
        .agg(F.count("*").alias("n_records"))
        .withColumn("make", normalize_name_nfc("marca"))
    )
    makes = build_lookup_table(
        spellings,
        ["make"],
        most_frequent("marca", "n_records").alias("main_marca"),
        F.count("*").alias("n_spellings"),
        F.sum("n_records").alias("n_make_records"),
    )
    return spellings.join(makes, "make").drop("make")


def resolve_fuel_type_conflicts(records: DataFrame) -> DataFrame:
    """Return vehicles whose valid records have conflicting fuel types, with the most frequent type for each.

    Ties go to the higher-precedence type, since a missing measure tends to produce a lower-precedence one.
    ``n_dissenting`` is the number of records counted under a different type in the gold table.
    """
    type_counts = F.array(
        *(F.count_if(F.col("tipo_di_alimentazione") == name) for name in FUEL_TYPES)
    )
    max_count = F.array_max("votes")
    most_frequent_type = F.lit(list(FUEL_TYPES))[
        F.array_position("votes", max_count) - 1
    ]
    return (
        filter_valid_rows(records)
        .select("id", fuel_type())
        .groupBy("id")
        .agg(F.count("*").alias("n_records"), type_counts.alias("votes"))
        .withColumns(
            {
                "usual_type": most_frequent_type,
                "n_dissenting": F.col("n_records") - max_count,
            }
        )
        .filter(F.col("n_dissenting") > 0)
        .select("id", "usual_type", "n_records", "n_dissenting")
    )
