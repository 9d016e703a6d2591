"""Strict numeric parsing of strings. Invalid input becomes null and never raises an error.

A plain cast is too lenient: it accepts ``NaN``, ``Infinity``, ``1d`` and ``0x1p3`` as
numbers, and a single such value corrupts every mean that includes it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carstrata.functions.text import is_not_blank

_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DECIMAL_CHARACTERS = "0123456789.+-eE "
_BIGINT_DIGITS = 19

# Candidates for type inference, narrowest first. Each accepts all values of the preceding types.
WIDENING_TYPES = ["int", "bigint", "double", "string"]


def is_integer_text(text: Column) -> Column:
    """Check whether the text is an optionally signed sequence of digits, ignoring surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN)


def parse_finite_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    # For strings limited to these characters, the cast succeeds only on valid decimal numbers.
    value = F.when(
        F.btrim(text, F.lit(_DECIMAL_CHARACTERS)) == "", text.try_cast("double")
    )
    # An overflow gives infinity, and infinity times 0 is NaN. A second condition would parse the text twice.
    return F.nanvl(value + value * 0, F.lit(None))


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number that fits in a bigint: ``9.0`` and ``9e0`` return 9, ``9.5`` returns null."""
    mantissa = F.translate(F.regexp_extract(text, _DECIMAL_PATTERN, 1), ".", "")
    n_significant = F.length(F.btrim(mantissa, F.lit("0")))
    # This cast is lossless within the limits checked below.
    decimal_value = text.try_cast(f"decimal(38, {_BIGINT_DIGITS})")
    return (
        F.when(is_integer_text(text), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_PATTERN) | (n_significant > _BIGINT_DIGITS), None)
        .when(n_significant == 0, 0)
        .when(~F.abs(text.try_cast("double")).between(1, 10.0**_BIGINT_DIGITS), None)
        .when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))
    )


def type_width(text: Column) -> Column:
    """Return the ``WIDENING_TYPES`` index of the narrowest type that fits the text, or null for null or blank text."""
    return (
        F.when(is_integer_text(text) & text.try_cast("int").isNotNull(), 0)
        .when(is_integer_text(text) & text.try_cast("bigint").isNotNull(), 1)
        .when(parse_finite_number(text).isNotNull(), 2)
        .when(is_not_blank(text), 3)
    )


def narrowest_type(width: Column) -> Column:
    """Aggregate ``type_width`` values into the name of the narrowest common type, defaulting to string."""
    return F.lit(WIDENING_TYPES)[
        F.coalesce(F.max(width), F.lit(WIDENING_TYPES.index("string")))
    ]


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast text to the given SQL type, returning null for invalid values."""
    if data_type == "bigint":
        return parse_whole_number(text)
    if data_type == "double":
        return parse_finite_number(text)
    return text.try_cast(data_type)


def build_column_casts(column_types: dict[str, str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that casts string columns to their target types."""
    return {
        name: try_cast_text(F.col(name), data_type)
        for name, data_type in column_types.items()
        if data_type != "string"
    }
