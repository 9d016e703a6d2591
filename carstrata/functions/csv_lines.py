"""Column expressions for parsing CSV lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carstrata.schemas import to_ddl

# As in RFC 4180, a quote inside a quoted field is doubled and a backslash is an ordinary character.
_CSV_OPTIONS = {"escape": '"'}
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"?'
# The parser's maxColumns must cover every field, so lines longer than this are truncated to the requested fields.
_LONG_LINE_THRESHOLD = 2000


def parse_csv_fields(line_col: str, field_names: Sequence[str]) -> Column:
    """Parse the leading fields into a struct of strings, ignoring extra fields. Empty and missing fields are null."""
    leading_fields = F.regexp_extract(
        line_col,
        f"^(?:(?:{_QUOTED_FIELD_PATTERN})?+[^,]*+,?+){{{len(field_names)}}}+",
        0,
    )
    text = F.when(
        F.octet_length(line_col) > _LONG_LINE_THRESHOLD, leading_fields
    ).otherwise(F.col(line_col))
    limit_options = {"maxColumns": str(_LONG_LINE_THRESHOLD + len(field_names) + 1)}
    return F.from_csv(
        text, to_ddl(dict.fromkeys(field_names, "string")), _CSV_OPTIONS | limit_options
    )


def field_count(line_col: str) -> Column:
    """Count the fields in a line, including trailing empty fields."""
    return (
        F.regexp_count(
            F.regexp_replace(line_col, f"(^|,){_QUOTED_FIELD_PATTERN}", "$1"),
            F.lit(","),
        )
        + 1
    )
