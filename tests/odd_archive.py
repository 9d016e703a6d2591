"""A test dataset sampled from a few edge-case values, so nulls, ties, duplicates and near-duplicates co-occur.

The malformed lines are synthetic.
"""

import json
import random
from datetime import timedelta

from carstrata.schemas import FEED_COLUMNS, FEED_MEASURES
from tests.builders import CSV_HEADER, at, spec

_IDS = [None, 7, 7, 7, 7, 7, -3, 0, 1, 2, 5, 10, 2**40, 2**63 - 1]
_MAKES = [
    None,
    "Alba",
    "Alba",
    "Alba",
    "Alba",
    "alba",
    " Alba",
    "",
    "  ",
    "Zéro",
    "Zéro",
    "Zero",
    "O'Neil",
]
_MODELS = [None, "Uno", "Uno", "Uno", "uno ", "Due, 3 porte", "", "\U0001f697"]
_ENGINES = [None, "1.5 Hybrid", "mild hybrid", "HYBRID", "Diesel", "two\nlines Hybrid"]
_MEASURE_VALUES = [
    None,
    None,
    None,
    0.0,
    -0.0,
    -1.0,
    0.05,
    0.15,
    1.005,
    2.675,
    5.5,
    6.0,
    6.5,
    7.25,
    999.0,
]
_POWERS = [None, 0.0, 99.5, 100.0, 100.5, 200.0, 200.1]
_EDITIONS = [
    at("2025-01-15T06:00"),
    at("2025-04-01"),
    at("2025-07-01T00:00:00.000001"),
    at("2025-10-01"),
]
_ARRIVALS = [
    at("2024-12-31T23:59:59.999999"),
    at("2025-01-01"),
    at("2025-01-08T12:00"),
    at("2025-01-09T12:00"),
    at("2025-04-01"),
    at("2025-04-01"),
    at("2025-06-30T23:59:59"),
    at("2025-07-01"),
    at("2025-11-30T13:00"),
]
_JSON_LINES = [
    "",
    "   ",
    "\t",
    "{}",
    ' {"id": 1, "marca": "Alba"} ',
    '{"id": 1, "marca": "Alba"} and more',
    '{"id": 1}{"id": 2}',
    '[{"id": 1, "marca": "Alba"}]',
    '{"id": 1, "marca": "Al',
    "{'id': 1}",
    '{"id": 1,}',
    '{"id": NaN}',
    "null",
    "17",
    "]",
    '{"id": 1, "id": 2, "marca": "Alba", "marca": null}',
    '{"id": 7.0, "marca": "Alba", "modello": "Uno", "Marca": "Other", "two words": 1, "": 2}',
    '{"id": "9.5", "marca": 500, "modello": false, "motorizzazione": ["Hybrid"]}',
    '{"id": 12345678.5, "marca": "Z\\u00e9ro", "ricarica": {"id": "P1", "kw": 11}}',
    '{"id": "9223372036854775808", "marca": "Alba", "emissioni_co2_gkm": "NaN", "autonomia_km": "7,1"}',
    '{"id": " 2 ", "marca": "Alba", "emissioni_co2_gkm": " 0.0 ", "autonomia_km": 7.1e2, "file_path": "x"}',
    '{"id": "", "marca": "", "accelerazione_0_100_s": false, "autonomia_km": "", "codice_lotto": null, "2wd": true}',
]
_CSV_LINES = [
    "",
    "  ",
    CSV_HEADER,
    "7,Alba,Uno,100,180,20000",
    "7,Alba,Uno,100,180,20000",
    '7.0,"Alba",Uno,200.1, 250 ,n/d',
    '1,Alba,"Due, 3 porte",100.5,,"9500,00"',
    "2,Alba,Uno,1e2,NaN,€ 9500",
    "2.5,Alba,Uno,90,180,20000",
    "5000000000, Alba,Uno",
    "5,Alba,Uno,200,190,30000,",
    '10,Alba,Uno,90,170,15000,"spare, field",x',
    ',"",,,,',
    "O'Neil",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all five tables."""
    rng = random.Random(11)
    records = [_random_record(rng, line_no) for line_no in range(1, 501)]
    resent_records = [row | {"line_no": row["line_no"] + 1000} for row in records[:30]]
    lines = [
        json.dumps({name: row[name] for name in FEED_COLUMNS}) for row in records[:150]
    ] + _JSON_LINES * 2
    blank_file = {
        "file_path": "blank file.json",
        "line_no": 1,
        "arrived_at": at("2025-12-02"),
        "line_text": "",
    }
    return {
        "feed_records": records + resent_records + records[20:50],
        "feed_lines": [
            *(
                _random_arrival(rng, n) | {"line_text": text}
                for n, text in enumerate(lines, 1)
            ),
            blank_file,
        ],
        "vehicle_specs": [spec(7), spec(7), *(_random_spec(rng) for _ in range(60))],
        "spec_editions": [
            *(
                _random_spec(rng) | {"published_at": edition}
                for edition in _EDITIONS
                for _ in range(40)
            ),
            *(spec(99) | {"published_at": edition} for edition in _EDITIONS),
            spec(None) | {"published_at": at("2025-05-01")},
        ],
        "spec_lines": [
            {"file_path": path, "line_no": line_no, "line_text": text}
            for path, texts in {
                "a.csv": _CSV_LINES,
                "b.csv": _CSV_LINES[3:6],
                "only header.csv": [],
            }.items()
            for line_no, text in enumerate([CSV_HEADER, *texts], start=1)
        ],
    }


def _random_key(rng: random.Random) -> dict:
    return {
        "id": rng.choice(_IDS),
        "marca": rng.choice(_MAKES),
        "modello": rng.choice(_MODELS),
    }


def _random_arrival(rng: random.Random, line_no: int) -> dict:
    file_index = rng.randrange(len(_ARRIVALS))
    return {
        "file_path": f"città {file_index}/a=b.json",
        "line_no": line_no,
        "arrived_at": _ARRIVALS[file_index],
    }


def _random_record(rng: random.Random, line_no: int) -> dict:
    arrival = _random_arrival(rng, line_no)
    delay = rng.choice([None, 0, -3600, 86_400, 86_400.000001, 9_000_000])
    sent_at = (
        None if delay is None else arrival["arrived_at"] - timedelta(seconds=delay)
    )
    measures = {name: rng.choice(_MEASURE_VALUES) for name in FEED_MEASURES}
    if rng.random() < 0.6:
        measures["autonomia_elettrica_km"] = None
    return (
        _random_key(rng)
        | measures
        | arrival
        | {"motorizzazione": rng.choice(_ENGINES), "sent_at": sent_at}
    )


def _random_spec(rng: random.Random) -> dict:
    return spec(
        None,
        rng.choice(_POWERS),
        rng.choice([None, 180.0]),
        rng.choice([None, 0.0, 20_000.5]),
    ) | _random_key(rng)
