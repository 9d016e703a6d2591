"""Test the pipeline end to end on a corpus with injected defects, and every query on empty tables."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from carstrata.llm import queries
from carstrata.llm.chat import format_conversations
from carstrata.llm.chat_digests import compute_conversation_digests
from carstrata.storage.scratch import materialize
from tests.builders import make_arrow_table, collect_sorted
from tests.llm.corpus import (
    DOCUMENT_TYPES,
    make_edge_case_rows,
    make_documents_df,
    random_text,
)

TABLES = {
    "documents": DOCUMENT_TYPES,
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "bigint"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

PER_DOCUMENT_QUERIES = [
    queries.benchmark_decontamination,
    queries.language_id,
    queries.quality_rules,
    queries.token_counts,
    queries.simhash_near_duplicates,
    queries.token_output,
    queries.quality_classifier,
    queries.source_mixing,
]

pytestmark = pytest.mark.usefixtures("tokenizer_folder")


def write_corpus(folder, **tables):
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def chat_digests(spark, folder):
    return compute_conversation_digests(
        format_conversations(queries.read_corpus_table(spark, folder, "conversations"))
    )


def test_applies_each_stage_and_writes_files_in_curriculum_order(spark, tmp_path):
    benchmark_text = random_text(100, 30)
    original = random_text(101, 4000)
    injected_rows = [
        (30, original, "a"),
        (31, f"{original} more", "a"),
        (32, f"{random_text(102)} {benchmark_text}", "b"),
    ]
    folder = write_corpus(tmp_path, benchmark=[{"item_id": 1, "text": benchmark_text}])
    corpus_df = make_documents_df(
        spark, [*make_edge_case_rows(), *injected_rows, (33, "again and " * 90, "a")]
    )
    results, docs_df = {}, corpus_df
    for stage_name, stage in corpus_pipeline.STAGES:
        docs_df = results[stage_name] = materialize(stage(spark, docs_df, folder))

    def get_doc_ids(stage_name):
        return [doc_id for (doc_id,) in collect_sorted(results[stage_name], "doc_id")]

    assert get_doc_ids("quality_rules") == [None, -22, 20, 21, 24, 24, 24, 30, 31, 32]
    assert get_doc_ids("simhash_near_duplicates") == [None, -22, 20, 24, 24, 30, 32]
    assert get_doc_ids("benchmark_decontamination") == [None, -22, 20, 24, 24, 30]
    assert get_doc_ids("source_mixing").count(30) == 2
    assert set(collect_sorted(results["source_mixing"])) <= set(
        collect_sorted(corpus_df)
    )
    mixed_rows = collect_sorted(
        results["source_mixing"], "_metadata.file_name", "_metadata.row_index", "doc_id"
    )
    assert [doc_id for _, doc_id in collect_sorted(docs_df, "start", "doc_id")] == [
        doc_id for *_, doc_id in mixed_rows
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[-2:]])
def test_final_stages_accept_in_memory_edge_case_rows(spark, tmp_path, stage):
    assert (20,) in collect_sorted(
        stage(
            spark,
            make_documents_df(spark, make_edge_case_rows()),
            write_corpus(tmp_path),
        ),
        "doc_id",
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_null_corpus_returns_one_row_per_document(spark, tmp_path, query):
    tables = {
        "documents": [{"doc_id": 2}, {}],
        "labels": [{"doc_id": 2, "quality": 0}, {}],
    }
    folder = write_corpus(
        tmp_path, benchmark=[{}, {"text": random_text(1, 20)}], **tables
    )
    assert [row[0] for row in collect_sorted(query(spark, folder))] == [None, 2]


@pytest.mark.parametrize(
    "query",
    [*PER_DOCUMENT_QUERIES, chat_digests, queries.html_extraction, corpus_pipeline.run],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
