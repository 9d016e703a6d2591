"""Test that token files preserve the stored order of the input documents."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from carstrata.llm.token_output import TokenLayout, read_tokens, write_tokens_as_stored
from carstrata.session import settings
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

LAYOUT = TokenLayout(end_id=0, sequence_length=16)
TEXTS = [*EDGE_CASE_TEXTS, *(random_text(n) for n in range(110))]
ROWS = list(
    zip(random.Random(0).choices([None, *range(90)], k=len(TEXTS)), TEXTS, strict=True)
)
# Listed in expected order. Covers a duplicate file name, an empty file and a part number that needs numeric sorting.
FILES = {
    "a/part-8": ROWS[:50],
    "b c/part-8": ROWS[50:53],
    "a/part-9": [],
    "a/part-10": ROWS[53:],
}


@pytest.fixture
def vocabulary(tokenizer_folder):
    return f"{tokenizer_folder}/byte_bpe_50k.json"


@pytest.fixture
def table(spark, tmp_path):
    """Return ``ROWS`` from Parquet files with many row groups and extra columns that collide with the writer's."""
    colliding_columns = dict.fromkeys(
        ["file", "row", "run", "number", "_metadata"], pa.string()
    )
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **colliding_columns})
    for name, rows in FILES.items():
        path = tmp_path / "table" / f"{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
        )
        pq.write_table(arrow_table, path, row_group_size=4)
    return spark.read.parquet(str(tmp_path / "table"), recursiveFileLookup=True)


@pytest.mark.parametrize(
    ("task_bytes", "is_shuffled"),
    [("6k", False), ("1g", False), ("1g", True)],
    ids=["several tasks per file", "several files per task", "shuffled since"],
)
def test_token_ids_preserve_stored_order(
    spark, tmp_path, table, vocabulary, task_bytes, is_shuffled
):
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(vocabulary)
    read_conf = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(
        spark, read_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        write_tokens_as_stored(
            table.repartition(3) if is_shuffled else table,
            output_dir,
            vocabulary,
            LAYOUT,
        )
    actual = sorted(read_tokens(spark, output_dir).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in ROWS
    ]
    assert [(row.doc_id, row.ids) for row in actual] == expected


def test_writes_one_token_file_per_non_empty_input_file(
    spark, tmp_path, table, vocabulary
):
    manifest_df = write_tokens_as_stored(
        table, str(tmp_path / "tokens"), vocabulary, LAYOUT
    )
    assert [n for _, n in collect_sorted(manifest_df, "file", "n_documents")] == [
        len(rows) for rows in FILES.values() if rows
    ]


def test_non_parquet_input_is_ordered_by_doc_id(spark, tmp_path, vocabulary):
    (tmp_path / "rows.json").write_text(
        '{"doc_id": 2, "text": "b"}\n{"doc_id": 1, "text": "a"}\n'
    )
    write_tokens_as_stored(
        spark.read.json(str(tmp_path / "rows.json")),
        str(tmp_path / "tokens"),
        vocabulary,
        LAYOUT,
    )
    assert collect_sorted(
        read_tokens(spark, str(tmp_path / "tokens")), "start", "doc_id"
    ) == [(0, 1), (2, 2)]
