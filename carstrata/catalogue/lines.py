"""Schema inference and validation for raw catalogue CSV lines (``file_path``, ``line_no``, ``line_text``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.csv_lines import parse_csv_fields, field_count
from carstrata.functions.numbers import (
    WIDENING_TYPES,
    narrowest_type,
    type_width,
    build_column_casts,
)
from carstrata.functions.text import is_not_blank
from carstrata.schemas import SPEC_COLUMNS, SPEC_TYPES


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (int, bigint, double or string) that fits all values in each column.

    The accompanying counts show how many non-numeric values caused a column to be widened to string.
    """
    position = F.col("position")
    fields = _parse_data_lines(lines).select(
        "line_no", F.posexplode(F.array(*SPEC_COLUMNS)).alias("position", "field")
    )
    all_positions = lines.sparkSession.range(len(SPEC_COLUMNS), numPartitions=1).toDF(
        "position"
    )
    return (
        fields.withColumn("width", type_width(F.col("field")))
        .unionByName(all_positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            (position + 1).cast("int").alias("column_no"),
            F.lit(list(SPEC_COLUMNS))[position].alias("column_name"),
            narrowest_type(F.col("width")).alias("inferred_type"),
            F.count("width").alias("n_values"),
            (F.count("line_no") - F.count("width")).alias("n_missing"),
            F.count_if(F.col("width") == WIDENING_TYPES.index("string")).alias(
                "n_non_numeric"
            ),
        )
        .drop("position")
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with the wrong field count, an unparseable number or an incomplete join key."""
    numeric_casts = build_column_casts(SPEC_TYPES)
    n_bad_numbers = sum(
        (F.isnotnull(name) & cast_value.isNull()).cast("int")
        for name, cast_value in numeric_casts.items()
    )
    key_incomplete = (
        numeric_casts["id"].isNull() | F.isnull("marca") | F.isnull("modello")
    )
    checked = _parse_data_lines(lines).select(
        "file_path",
        "line_no",
        "line_text",
        field_count("line_text").alias("n_fields"),
        n_bad_numbers.alias("n_bad_numbers"),
        key_incomplete.alias("key_incomplete"),
    )
    return checked.filter(
        (checked.n_fields != len(SPEC_COLUMNS))
        | (checked.n_bad_numbers > 0)
        | checked.key_incomplete
    )


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV fields into string columns, skipping headers and blank lines."""
    data_lines = lines.filter((F.col("line_no") != 1) & is_not_blank("line_text"))
    return data_lines.select(
        "*", F.inline(F.array(parse_csv_fields("line_text", SPEC_COLUMNS)))
    )
