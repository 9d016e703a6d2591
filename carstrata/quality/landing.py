"""Data quality checks on raw landing lines: ``file_path``, ``line_no``, ``arrived_at``, ``line_text``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sums
from carstrata.functions.dates import utc_day
from carstrata.functions.json_lines import (
    field_text,
    explode_key_types,
    with_json_fields,
)
from carstrata.functions.numbers import parse_finite_number, parse_whole_number
from carstrata.functions.text import is_not_blank
from carstrata.operators.joins import compare_row_counts, skewed_join
from carstrata.schemas import FEED_MEASURES
from carstrata.storage.scratch import materialize
from carstrata.storage.tables import SnapshotTable
from carstrata.storage.warehouse import Warehouse

FEED_KEYS_TABLE_NAME = "feed_keys"

_JSON_VALUE_TYPES = ("null", "number", "string", "boolean", "nested")


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Return the record count, value type counts and first-seen time of each top-level key in the valid lines."""
    return (
        explode_key_types(lines)
        .groupBy("key_name")
        .agg(
            F.count("*").alias("n_records"),
            *(
                F.count_if(F.col("kind") == value_type).alias(f"n_{value_type}")
                for value_type in _JSON_VALUE_TYPES
            ),
            F.min("arrived_at").alias("first_seen_at"),
        )
    )


def discover_schema(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Save the result of ``profile_json_keys`` as a table for later runs, and return it."""
    table = SnapshotTable(
        *warehouse.place(
            FEED_KEYS_TABLE_NAME,
            "The keys of the JSON feed, with the kinds of their values",
        )
    )
    table.replace(profile_json_keys(lines))
    return table.read()


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines that are not a single JSON object, with their file's malformed and total record counts."""
    records = lines.filter(is_not_blank("line_text"))
    # The few malformed lines are used twice, so materialize them to avoid parsing every line again.
    malformed = materialize(
        with_json_fields(records).filter(F.isnull("fields")).drop("fields")
    )
    file_counts = compare_row_counts(
        {"n_broken_in_file": malformed, "n_records_in_file": records}, "file_path"
    )
    # The join key can be skewed: every line of a large file may be malformed, e.g. due to a wrong encoding.
    return skewed_join(
        malformed,
        materialize(file_counts.filter(F.col("n_broken_in_file") > 0)),
        ["file_path"],
    )


def find_cast_failures(lines: DataFrame) -> DataFrame:
    """Return every id and measure that becomes null when cast, with its file path, line number and ``raw_value``."""
    numeric_cols = ["id", *FEED_MEASURES]
    location_cols = ["file_path", "line_no"]
    raw_value = F.col("raw_value")
    cast_failed = F.when(
        F.col("column_name") == "id", parse_whole_number(raw_value).isNull()
    ).otherwise(parse_finite_number(raw_value).isNull())
    return (
        with_json_fields(lines, numeric_cols)
        .select(
            *location_cols,
            *(
                field_text(name, every_digit=name == "id").alias(name)
                for name in numeric_cols
            ),
        )
        .unpivot(location_cols, numeric_cols, "column_name", "raw_value")
        .filter(raw_value.isNotNull() & cast_failed)
    )


def compute_daily_volume(lines: DataFrame) -> DataFrame:
    """Count files, records and bytes per UTC arrival day. Empty days are included, since missing data is also a failure."""
    file_stats = lines.groupBy(
        utc_day("arrived_at").alias("arrival_day"), "file_path"
    ).agg(
        F.count_if(is_not_blank("line_text")).alias("n_records"),
        F.sum(F.octet_length("line_text")).alias("n_bytes"),
    )
    first_day, last_day = (
        F.unix_date(utc_day(agg_fn("arrived_at"))) for agg_fn in (F.min, F.max)
    )
    date_spine = (
        lines.agg(F.sequence(first_day, last_day).alias("days"))
        .select(F.explode("days").alias("day"))
        .select(F.date_from_unix_date("day").alias("arrival_day"))
    )
    return (
        file_stats.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("arrival_day")
        .agg(
            F.count("file_path").alias("n_files"),
            *sums("n_records", "n_bytes"),
            F.max("n_records").alias("max_file_records"),
        )
        .fillna(0)
    )


def compute_consumer_backlog(
    lines: DataFrame, records_by_consumer: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each file's record count, the count stored by each consumer, and the slowest consumer's backlog.

    ``records_by_consumer`` maps each consumer's name to its landed records.
    """
    file_counts = lines.groupBy("file_path").agg(
        F.count_if(is_not_blank("line_text")).alias("n_records")
    )
    records_by_count_col = {
        f"n_in_{name}": records for name, records in records_by_consumer.items()
    }
    return (
        file_counts.join(
            compare_row_counts(records_by_count_col, "file_path"), "file_path", "left"
        )
        .fillna(0)
        .withColumn(
            "n_backlog",
            F.col("n_records") - F.array_min(F.array(*records_by_count_col)),
        )
    )
