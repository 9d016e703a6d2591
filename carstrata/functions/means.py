"""Means that can be merged across batches and are rounded as exact decimals.

Floating-point sums depend on row order, so a mean of exactly 7.25 may round up in one run and down in the next.
Summing decimals avoids that but is several times slower and overflows on extreme values.

Instead, each measure is aggregated into a *total*: a struct with the value count ``n`` and the sums of the whole
``units``, whole ``millionths`` and remaining ``trillionths``. For values with up to twelve decimal places these sums
are integers, which doubles add exactly up to 2**53; six more places are retained as fractions. Only the rare values
that have trillionths are cast to decimal. A total column is named after its measure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_PARTS = ("n", "units", "millionths", "trillionths")

# Defined as SQL templates so that SQL statements can reuse them.
_MILLIONTHS_SQL = "rint(({measure} - rint({measure})) * 1e6)"
_FRACTION_SQL = "try_cast({measure} AS decimal(34, 18)) - try_cast(rint({measure}) AS decimal(17, 0))"
TOTAL_SQL = f"""named_struct(
    'n', count({{measure}}),
    'units', sum(rint({{measure}})),
    'millionths', sum({_MILLIONTHS_SQL}),
    'trillionths', sum(CASE
        WHEN abs({{measure}}) >= 1e9 OR rint({{measure}} * 1e6) / 1e6 <> {{measure}}
        THEN double(try_cast({_FRACTION_SQL} AS decimal(18, 18)) * 1e12BD - bigint({_MILLIONTHS_SQL}) * 1000000)
        ELSE 0d
    END))"""
MEAN_SQL = "try_divide({total}.units + {total}.millionths / 1e6 + zeroifnull({total}.trillionths) / 1e12, {total}.n)"
_DECIMAL_MEAN_SQL = """try_divide(
    try_cast({total}.units AS decimal(18, 0))
        + try_cast({total}.millionths AS decimal(22, 0)) * 1e-6BD
        + try_cast({total}.trillionths AS decimal(24, 6)) * 1e-12BD,
    {total}.n)"""
ROUNDED_MEAN_SQL = f"coalesce(double(round({_DECIMAL_MEAN_SQL}, {{decimals}})), round({MEAN_SQL}, {{decimals}}))"


def total_of(measure: str) -> Column:
    """Aggregate a measure's values into a total struct."""
    return F.expr(TOTAL_SQL.format(measure=measure)).alias(measure)


def merged(total: str) -> Column:
    """Merge partial totals by summing each struct field."""
    return _map_total_parts(f"sum({total}.{{}})").alias(total)


def scale_total(total: str, weight_col: str) -> Column:
    """Scale a total as if each value occurred ``weight_col`` times."""
    return _map_total_parts(f"{total}.{{}} * {weight_col}")


def value_count(total: str) -> Column:
    """Return the number of non-null values aggregated into a total."""
    return F.zeroifnull(F.col(total)["n"])


def mean(total: str) -> Column:
    """Compute the unrounded mean from a total, or null if it has no values."""
    return F.expr(MEAN_SQL.format(total=total))


def rounded_mean(total: str, decimals: int) -> Column:
    """Compute the mean from a total in decimal arithmetic, rounding half away from zero."""
    return F.expr(ROUNDED_MEAN_SQL.format(total=total, decimals=decimals))


def _map_total_parts(sql_template: str) -> Column:
    """Build a total struct by formatting ``sql_template`` with each field name."""
    field_exprs = ", ".join(
        f"{sql_template.format(part)} AS {part}" for part in TOTAL_PARTS
    )
    return F.expr(f"struct({field_exprs})")
