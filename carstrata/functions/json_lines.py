"""Strict, standard-compliant parsing of JSON objects in the ``line_text`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstrata.schemas import to_ddl

# Spark's parser is lenient by default; these options enforce standard JSON and lift its size limits.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "@fault",
}
_STRING_MAP_TYPE = "map<string,string>"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^"\d-]++)*+)([-\d][-+.\deE]*+)'
)

# How Spark renders unquoted numbers with a fraction or an exponent, and those that overflow a double.
_FORMATTED_DOUBLE_PATTERN = r"^-?\d++\.\d++(E-?\d++)?\z"
_INFINITY_LITERALS = ['"Infinity"', '"-Infinity"']

# Beyond this nesting depth, Spark can neither serialize a value nor list the keys of the line containing it.
_NESTING_THRESHOLD = 990
# Rewrites an object with each nested value encoded as a JSON string. The aggregate records the offsets where the
# depth changes between 1 and 2, so every second segment between those offsets is a nested value.
_FLATTENED_SQL = r"""aggregate(
    regexp_extract_all({line}, r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{{}}]++|.', 0),
    named_struct('depth', 0, 'at', 0, 'cuts', array(0)),
    (so_far, token) -> named_struct(
        'depth', so_far.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')),
        'at', so_far.at + length(token),
        'cuts', CASE
            WHEN so_far.depth = 1 AND token IN ('[', '{{') THEN so_far.cuts || array(so_far.at)
            WHEN so_far.depth = 2 AND token IN (']', '}}') THEN so_far.cuts || array(so_far.at + 1)
            ELSE so_far.cuts
        END),
    done -> array_join(transform(
        transform(done.cuts, (cut, i) -> substr({line}, cut + 1, coalesce(get(done.cuts, i + 1), done.at) - cut)),
        (piece, i) -> if(i % 2 = 0, piece, btrim(to_json(array(piece)), '[]'))), ''))"""


def with_json_fields(lines_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a ``fields`` struct with the given top-level keys, null unless the line is exactly one JSON object.

    Strings are unescaped, JSON nulls and missing keys become null, and other values are returned as JSON text.
    Duplicate keys resolve to their last value.
    """
    text = _stringify_deep_values("line_text") if keys else F.col("line_text")
    return _with_parsed_object(
        lines_df, text, f"struct<{to_ddl(dict.fromkeys([*keys, '@end'], 'string'))}>"
    )


def field_text(key: str, every_digit: bool) -> Column:
    """Return the value of ``key`` in ``fields`` as a string.

    Spark parses unquoted numbers with a fraction or exponent as doubles, so ``1e999`` overflows to ``"Infinity"`` and
    long ids lose precision. Overflow is always corrected, and precision loss only if ``every_digit`` is set, by
    reparsing just the affected lines with their numbers quoted.
    """
    text = F.col("fields")[key]
    needs_reparse = text.isin(_INFINITY_LITERALS)
    if every_digit:
        needs_reparse |= text.contains(".") & text.rlike(_FORMATTED_DOUBLE_PATTERN)
    numbers_quoted = F.regexp_replace("line_text", _NEXT_NUMBER_PATTERN, '$1"$2"')
    return F.when(
        needs_reparse,
        F.from_json(numbers_quoted, to_ddl({key: "string"}), _STRICT_JSON_OPTIONS)[key],
    ).otherwise(text)


def find_unknown_keys(known_keys: Sequence[str], line_col: str = "line_text") -> Column:
    """Return the line's top-level keys that are not in ``known_keys``. Known keys must not contain commas.

    Values are skipped for speed, so this may also return keys for lines that ``with_json_fields`` rejects.
    """
    # json_object_keys fails on lines that exceed a parser limit, and its limits are not configurable.
    fallback_keys = F.map_keys(
        F.from_json(
            F.expr(_FLATTENED_SQL.format(line=f"`{line_col}`")),
            _STRING_MAP_TYPE,
            _STRICT_JSON_OPTIONS,
        )
    )
    keys = F.coalesce(
        F.json_object_keys(line_col),
        F.when(F.octet_length(line_col) > _NESTING_THRESHOLD, fallback_keys),
    )
    return (
        F.array_except(keys, F.split(F.lit(",".join(known_keys)), ","))
        if known_keys
        else keys
    )


def explode_key_types(lines_df: DataFrame) -> DataFrame:
    """Explode each valid line into one row per top-level key, adding ``key_name`` and ``kind``.

    ``kind`` is the JSON type of the key's last value: null, number, string, boolean or nested.
    """
    # Prefix every string with "s" so that the first character of a value identifies its type.
    prefixed_line = F.regexp_replace(
        "line_text", rf'"({_STRING_CONTENT_PATTERN}"?)', '"s$1'
    )
    first_char = F.substring("value", 1, 1)
    value_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isin("{", "["), "nested")
        .otherwise("number")
    )
    return (
        _with_parsed_object(
            lines_df.withColumn("marked", prefixed_line),
            _stringify_deep_values("marked"),
            _STRING_MAP_TYPE,
        )
        .withColumn("keys_backwards", F.reverse(F.map_keys("fields")))
        .select(*lines_df.columns, "keys_backwards", F.posexplode("fields"))
        .filter(
            F.array_position("keys_backwards", F.col("key")) + F.col("pos")
            == F.size("keys_backwards")
        )
        .select(
            *lines_df.columns,
            F.substr("key", F.lit(2)).alias("key_name"),
            value_type.alias("kind"),
        )
    )


def _stringify_deep_values(line_col: str) -> Column:
    """Encode nested values as strings if the line is valid JSON and may exceed Spark's nesting limit."""
    may_be_deep = (F.octet_length(line_col) > 2 * _NESTING_THRESHOLD) & (
        F.regexp_count(line_col, F.lit(r"[\[{]")) > _NESTING_THRESHOLD
    )
    is_valid_json = F.from_json(
        line_col, "`@end` string, `@fault` string", _STRICT_JSON_OPTIONS
    )["@fault"].isNull()
    return F.when(
        may_be_deep & is_valid_json, F.expr(_FLATTENED_SQL.format(line=line_col))
    ).otherwise(F.col(line_col))


def _with_parsed_object(
    lines_df: DataFrame, text: Column, object_type: str
) -> DataFrame:
    # Spark stops parsing after the first value and would accept '{"a": 1} junk'. To reject trailing content, wrap
    # the text in an array whose second element, a checksum of the line, must follow it immediately.
    checksum = F.xxhash64("line_text").cast("string")
    wrapped_json = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"@end":"'), checksum, F.lit('"}]}')
    )
    envelope = F.from_json(
        wrapped_json,
        f"pair array<{object_type}>, `@fault` string",
        _STRICT_JSON_OPTIONS,
    )
    pair = F.col("pair")
    is_fully_parsed = (
        F.col("@fault").isNull()
        & (F.size(pair) == 2)
        & (F.get(pair, 1)["@end"] == checksum)
    )
    # The generator blocks predicate pushdown, so downstream filters don't make Spark reparse the line.
    parsed_df = lines_df.select("*", F.inline(F.array(envelope)))
    return parsed_df.select(
        *lines_df.columns, F.when(is_fully_parsed, F.get(pair, 0)).alias("fields")
    )
