"""Tests for column expressions against hand-picked cases and plain Python. The malformed inputs are synthetic."""

import json
import math
import random
import re
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carstrata.functions.classify import fuel_type, power_class, is_zero_emission
from carstrata.functions.csv_lines import field_count
from carstrata.functions.dates import utc_day, utc_month
from carstrata.functions.json_lines import (
    field_text,
    find_unknown_keys,
    explode_key_types,
    with_json_fields,
)
from carstrata.functions.means import rounded_mean
from carstrata.functions.numbers import parse_finite_number, parse_whole_number
from carstrata.operators.totals import compute_totals
from carstrata.session import settings
from tests.builders import (
    ELECTRIC,
    HYBRID,
    PETROL,
    PLUG_IN,
    at,
    make_df,
    record,
    make_records_df,
)


def evaluate(spark, expression, dtype, inputs, column="x"):
    """Load the inputs into the named column and map each one to the expression's result."""
    rows = (
        make_df(spark, {column: dtype}, [(value,) for value in inputs])
        .select(expression)
        .collect()
    )
    return dict(zip(inputs, (row[0] for row in rows), strict=True))


def test_fuel_type_uses_first_matching_rule(spark):
    cases = [
        (ELECTRIC | {"motorizzazione": "Hybrid"}, "Elettrico"),
        ({"consumo_elettrico_kwh100km": 0.0}, "Elettrico"),
        (PLUG_IN, "PHEV"),
        ({"autonomia_elettrica_km": -1.0}, "PHEV"),
        (HYBRID, "Ibrido"),
        ({"motorizzazione": "two\nlines Hybrid"}, "Ibrido"),
        (PETROL | {"motorizzazione": "mild hybrid"}, "Termico"),
        (PETROL | {"consumo_elettrico_kwh100km": 15.0}, "Termico"),
        ({}, "Termico"),
    ]
    rows = (
        make_records_df(spark, [record(1, **overrides) for overrides, _ in cases])
        .select(fuel_type())
        .collect()
    )
    assert [row[0] for row in rows] == [fuel for _, fuel in cases]


def test_power_class_bounds_are_inclusive_and_null_maps_to_veloce(spark):
    expected = {
        -1.0: "Lenta",
        100.0: "Lenta",
        100.5: "Media",
        200.0: "Media",
        200.1: "Veloce",
        None: "Veloce",
    }
    assert (
        evaluate(spark, power_class(), "double", list(expected), "potenza_cv")
        == expected
    )


def test_zero_emission_requires_exactly_zero(spark):
    expected = {-0.0: True, 0.5: False, -1.0: False, None: False}
    assert (
        evaluate(
            spark, is_zero_emission(), "double", list(expected), "emissioni_co2_gkm"
        )
        == expected
    )


NUMBER_TEXTS = [
    *[
        "9",
        " 9 ",
        "+9",
        "-9",
        "9.0",
        "9.",
        ".5",
        "9.5",
        "7.1e0",
        "900E-2",
        "1e18",
        "1e19",
        "-0",
        "0e999999",
        "007",
    ],
    *[
        "",
        " ",
        "n/d",
        "NaN",
        "Infinity",
        "-inf",
        "5,4",
        "1d",
        "0x1p3",
        "\t5",
        "5\n",
        "1 2",
        "٣",
        "1e",
        "false",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "9223372036854775807.0",
    ],
    *[
        "9007199254740993.0",
        "9.0000000000000000000001",
        "0.9999999999999999999",
        "1e-400",
        "1e400",
        "9" * 400,
    ],
    *["1" + "0" * 50 + "e-50", "0." + "0" * 50 + "1e51", "9." + "0" * 60, "1e-999999"],
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly(spark, ansi):
    rng = random.Random(1)
    texts = sorted(
        {
            *NUMBER_TEXTS,
            *(
                "".join(rng.choices("0019.eE+- ", k=rng.randint(1, 6)))
                for _ in range(1500)
            ),
        }
    )
    parseable = [
        text
        for text in texts
        if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
    ]
    finite = {text: float(text) for text in parseable if math.isfinite(float(text))}
    exact = {text: Fraction(text) for text in finite}
    integers = {
        text: int(value)
        for text, value in exact.items()
        if value.denominator == 1 and -(2**63) <= value < 2**63
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate(spark, parse_finite_number(F.col("x")), "string", texts)
            == dict.fromkeys(texts) | finite
        )
        assert (
            evaluate(spark, parse_whole_number(F.col("x")), "string", texts)
            == dict.fromkeys(texts) | integers
        )


_KEYS = ["a", "b", "c", "id"]


def parse_json_object(line):
    """Parse the line into a dict, or return None if it is not exactly one standard-compliant JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def assert_parsing_matches_python(spark, lines):
    lines = sorted(set(lines))
    lines_df = make_df(spark, {"line_text": "string"}, [(line,) for line in lines])
    objects = {line: parse_json_object(line) for line in lines}
    valid_lines = {
        row.line_text
        for row in with_json_fields(lines_df).filter("fields IS NOT NULL").collect()
    }
    assert valid_lines == {line for line in lines if objects[line] is not None}
    for line, fields, unknown_keys in (
        with_json_fields(lines_df, _KEYS)
        .select("*", find_unknown_keys(_KEYS))
        .collect()
    ):
        expected = objects[line]
        assert (fields is None) == (expected is None), line
        if expected is not None:
            assert sorted(unknown_keys) == sorted(expected.keys() - set(_KEYS)), line
            for key in _KEYS:
                is_null_or_string = fields[key] is None or isinstance(
                    expected[key], str
                )
                assert (
                    fields[key] if is_null_or_string else json.loads(fields[key])
                ) == expected.get(key), line
    json_types = {
        type(None): "null",
        int: "number",
        float: "number",
        str: "string",
        bool: "boolean",
    }
    assert sorted(map(tuple, explode_key_types(lines_df).collect())) == sorted(
        (line, key, json_types.get(type(value), "nested"))
        for line in lines
        for key, value in (objects[line] or {}).items()
    )


_TEXT = st.text(st.characters(exclude_categories=["Cs"]), max_size=5) | st.sampled_from(
    ['"', "\\", "true", "{}", "s"]
)
_JSON = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | _TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_TEXT, children, max_size=2),
    max_leaves=3,
)


@given(
    objects=st.lists(
        st.dictionaries(_TEXT | st.sampled_from(_KEYS), _JSON, max_size=4),
        min_size=30,
        max_size=30,
    )
)
def test_json_object_parsing_matches_python(spark, objects):
    lines = [
        json.dumps(value, ensure_ascii=ascii_only)
        for value in objects
        for ascii_only in (True, False)
    ]
    assert_parsing_matches_python(spark, lines)


def test_malformed_json_detection_matches_python(spark):
    rng = random.Random(2)
    valid_line = (
        '{"id": 1, "a": "x\\"y", "b": [1.5, {"id": null}], "id": true, "c": -2e1}'
    )
    lines = [valid_line[:end] for end in range(len(valid_line) + 1)]
    lines += [
        valid_line + suffix
        for suffix in (
            " ",
            "\t",
            " x",
            "]",
            "}",
            ",",
            valid_line,
            f",{valid_line}",
            ',{"@end":"0"}]} x',
        )
    ]
    lines += [
        '{"a": "x\\q, "b": 1}',
        '{"a": "x\t, "b": 1}',
        '{"b": ["x\\q], "c": 1}',
        '{"@end": 1, "@fault": 2}',
    ]
    lines += [
        '{"id": 1, "z": ' + "[" * 1100 + inner + "]" * 1100 + ', "a": "x"}'
        for inner in ('"]"', "1,", "]")
    ]
    for _ in range(3000):
        start = rng.randrange(len(valid_line))
        noise = "".join(rng.choices("{}[]\",:\\' 01.-\tN", k=rng.randint(0, 2)))
        lines.append(
            valid_line[:start] + noise + valid_line[start + rng.randint(0, 3) :]
        )
    assert_parsing_matches_python(spark, lines)


def test_field_text_can_preserve_numeric_literals(spark):
    expected = {
        '{"a": 9007199254740993.0}': "9007199254740993.0",
        '{"b": "\\"a\\": 1.5", "c": [{"a": 2.5}], "a": 12345678.50}': "12345678.50",
        '{"a": 1.5, "a": -1e999}': "-1e999",
        '{"a": "1.50"}': "1.50",
        '{"a": "\\"Infinity\\""}': '"Infinity"',
        '{"a": [1.5]}': "[1.5]",
        '{"b": 1.5}': None,
    }
    parsed_df = with_json_fields(
        make_df(spark, {"line_text": "string"}, [(line,) for line in expected]), ["a"]
    )
    assert (
        dict(parsed_df.select("line_text", field_text("a", every_digit=True)).collect())
        == expected
    )


def test_field_count_ignores_commas_in_quoted_fields(spark):
    expected = {
        "a": 1,
        "a,,": 3,
        '"a,b",c': 2,
        'a,"b"",c",d': 3,
        '"a,","b,"': 2,
        'a"b,c"d': 2,
    }
    assert evaluate(spark, field_count("x"), "string", list(expected)) == expected


def test_day_and_month_truncation_uses_utc(spark):
    days = {
        at("2025-01-31T23:59:59.999999"): date(2025, 1, 31),
        at("1969-12-31T12:00"): date(1969, 12, 31),
    }
    assert evaluate(spark, utc_day("x"), "timestamp", list(days)) == days
    months = {timestamp: day.replace(day=1) for timestamp, day in days.items()}
    assert evaluate(spark, utc_month("x"), "timestamp", list(days)) == months


def test_means_are_rounded_as_exact_decimals(spark):
    rng = random.Random(3)
    groups = [
        [1.005],
        [2.675],
        [-2.5],
        [0.1, 0.2],
        [0.35] * 1000,
        [0.2499999999],
        [None],
        [1e15, 0.25, -1e15, 0.75],
    ]
    groups += [
        [rng.randint(-2000, 2000) / 100 for _ in range(rng.choice([2, 4, 10]))]
        for _ in range(500)
    ]
    groups += [
        [8.1499999, 8.1500001],
        [5.1234567, 5.1765433],
        [0.1 + 0.2, 0.19999999999999996],
        [1e12 + 0.1, 0.2],
    ]
    for scale in (10**n_decimals for n_decimals in range(7, 13) for _ in range(60)):
        tie, (a, b) = rng.randint(-999, 999) * scale // 10 + scale // 20, rng.choices(
            range(scale), k=2
        )
        groups.append(
            [
                (tie + offset) / scale
                for offset in (a, b, rng.choice([-1, 0, 0, 1]) - a - b)
            ]
        )
    values_df = make_df(
        spark,
        {"g": "bigint", "x": "double"},
        [(g, x) for g, group in enumerate(groups) for x in group],
    )
    means_df = compute_totals(values_df, ["g"], ["x"]).select(
        "g", *(rounded_mean("x", decimals) for decimals in range(3))
    )

    def expected_mean(group, decimals):
        if group == [None]:
            return None
        scaled = sum(Fraction(repr(x)) for x in group) / len(group) * 10**decimals
        return (
            math.copysign(math.floor(abs(scaled) + Fraction(1, 2)), scaled)
            / 10**decimals
        )

    assert sorted(means_df.collect()) == [
        (g, *(expected_mean(group, d) for d in range(3)))
        for g, group in enumerate(groups)
    ]


def test_mean_of_extreme_values_does_not_overflow(spark):
    totals_df = compute_totals(
        make_df(spark, {"x": "double"}, [(1e300,), (3e300,), (0.5,)]), [], ["x"]
    )
    assert totals_df.select(rounded_mean("x", 1)).first()[0] == pytest.approx(4e300 / 3)
