"""Builders for small test inputs. All makes, models and figures in the tests are fictional."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from carstrata.schemas import RECORD_TYPES, SPEC_COLUMNS, SPEC_TYPES, to_ddl
from carstrata.sources.datasets import DATASET_TABLES
from carstrata.sources.files import BatchLimit, stream_parquet

CSV_HEADER = ",".join(SPEC_COLUMNS)

# Field values that classify a record as each fuel type.
PETROL = {"consumo_misto_wltp_l100km": 6.0}
HYBRID = PETROL | {"motorizzazione": "1.5 Hybrid"}
PLUG_IN = HYBRID | {"consumo_elettrico_kwh100km": 15.0, "autonomia_elettrica_km": 60.0}
ELECTRIC = {"consumo_elettrico_kwh100km": 17.0, "autonomia_elettrica_km": 400.0}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(types: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()}),
    )


def make_df(
    spark: SparkSession, types: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from mappings or tuples."""
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(types, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(types, row_dicts))


def record(vehicle: int | None, **values) -> dict:
    """Build an ingested record for an Alba Uno; ``values`` override the defaults."""
    metadata = {"arrived_at": at("2025-03-01"), "file_path": "a.json"}
    return {"id": vehicle, "marca": "Alba", "modello": "Uno"} | metadata | values


def with_line_numbers(records: Iterable[dict]) -> list[dict]:
    """Set ``line_no`` to each record's 1-based position, unless it is already set."""
    return [{"line_no": line_no} | row for line_no, row in enumerate(records, start=1)]


def spec(
    vehicle: int | None,
    power: float | None = 90,
    speed: float | None = 180,
    price: float | None = 20_000,
    **names,
) -> dict:
    """Build a catalogue row for an Alba Uno; ``names`` override the defaults."""
    measures = {
        "potenza_cv": power,
        "velocita_max_kmh": speed,
        "prezzo_base_eur": price,
    }
    return {"id": vehicle, "marca": "Alba", "modello": "Uno"} | measures | names


def make_records_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of ingested records."""
    return make_df(spark, RECORD_TYPES, with_line_numbers(records))


def make_specs_df(spark: SparkSession, specs: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of catalogue rows."""
    return make_df(spark, SPEC_TYPES, specs)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_archive(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write an archive with the given rows and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, types in DATASET_TABLES.items():
        pq.write_table(
            make_arrow_table(types, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_lines(path: Path, *lines: str | Mapping) -> None:
    """Write a text file atomically, as producers must. Mappings are serialized as JSON lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f"_{path.name}")
    staging_path.write_text(
        "".join(
            (line if isinstance(line, str) else json.dumps(line)) + "\n"
            for line in lines
        ),
        "utf-8",
    )
    staging_path.replace(path)


class Inbox:
    """A streaming source directory that receives ingested records one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.n_deliveries = 0
        self.stream = stream_parquet(
            spark, str(folder), to_ddl(RECORD_TYPES), BatchLimit(max_files=1)
        )

    def deliver(self, *records: dict) -> None:
        """Write the records to a new file, which the stream reads as one micro-batch."""
        self.n_deliveries += 1
        rows = with_line_numbers(
            row | {"file_path": f"{self.n_deliveries}.json"} for row in records
        )
        pq.write_table(
            make_arrow_table(RECORD_TYPES, rows),
            self.folder / f"{self.n_deliveries}.parquet",
        )


def fail_after_first_batch(run_job) -> None:
    """Inject a failure after a batch is written but before it is checkpointed."""

    def fail(batch_id: int) -> None:
        raise RuntimeError("power cut")

    with pytest.raises((StreamingQueryException, RuntimeError), match="power cut"):
        run_job(fail)
