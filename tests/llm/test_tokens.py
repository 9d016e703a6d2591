"""Test token counts and token files against full-text encodings from the tokenizer libraries."""

import random
import zlib
from collections import Counter
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from carstrata.llm.buffers import Texts, as_bytes
from carstrata.llm.sequence_files import SequenceFile
from carstrata.llm.token_counts import count_tokens
from carstrata.llm.token_output import (
    TokenLayout,
    read_checksums,
    read_tokens,
    write_tokens,
)
from carstrata.llm.tokenizer import Encoder, Vocabulary
from tests.builders import collect_sorted
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    random_text,
)


def encode_by_pre_token(vocab_path, texts):
    encoder = Encoder(Vocabulary.read(None, vocab_path))
    pre_tokens, offsets = encoder.split(Texts.of(pa.array(texts, pa.string())))
    ids = list(encoder.encode(as_bytes(pre_tokens.dictionary_decode())))
    return [list(chain(*ids[start:end])) for start, end in pairwise(offsets)], len(
        pre_tokens
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_pre_token_encoding_matches_full_text_encoding(tokenizer_folder, name):
    rng = random.Random(0)
    fragments = [
        *"   \n\n\r\t\x0b\x1c\x85\xa0   　▁aZé字😀1.,;!_|-'",
        "'s",
        "the",
        "<|endoftext|>",
        "<s>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(10_000)
    ]
    ids, n_pre_tokens = encode_by_pre_token(f"{tokenizer_folder}/{name}", texts)
    assert ids == reference_token_ids(f"{tokenizer_folder}/{name}", texts)
    assert n_pre_tokens > len(texts)


def test_skips_pre_tokenization_when_vocabulary_merges_across_words(tmp_path):
    vocab_path = str(tmp_path / "phrases.json")
    Tokenizer(
        models.BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    ).save(vocab_path)
    assert encode_by_pre_token(vocab_path, ["a a", " a"]) == ([[3], [1, 0]], 2)


@pytest.mark.parametrize(
    ("name", "max_common"), [("piece_bpe_32k.model", 100), ("byte_bpe_50k.json", 0)]
)
def test_token_counts_match_reference_tokenizer(
    spark, tokenizer_folder, name, max_common
):
    rows = make_edge_case_rows()
    vocab_path = f"{tokenizer_folder}/{name}"
    counts = map(len, reference_token_ids(vocab_path, [text for _, text, _ in rows]))
    expected = [
        (doc_id, len((text or "").encode()), n)
        for (doc_id, text, _), n in zip(rows, counts, strict=True)
    ]
    assert Counter(
        collect_sorted(
            count_tokens(make_documents_df(spark, rows), vocab_path, max_common)
        )
    ) == Counter(expected)


@pytest.mark.parametrize(
    "layout",
    [TokenLayout(0, 16, file_ids=500), TokenLayout(70_000)],
    ids=["16 bits", "32 bits"],
)
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, tokenizer_folder, layout
):
    rows = [*make_edge_case_rows(), (30, "! !")]
    vocab_path = f"{tokenizer_folder}/byte_bpe_50k.json"
    output_dir = tmp_path / "a b%20"
    manifest = (
        write_tokens(
            make_documents_df(spark, rows), str(output_dir), vocab_path, layout
        )
        .orderBy("file")
        .collect()
    )
    stored_rows = read_tokens(spark, str(output_dir)).orderBy("start").collect()

    expected_ids = [
        (*ids, layout.end_id)
        for ids in reference_token_ids(vocab_path, [row[1] for row in rows])
    ]
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == Counter(
        zip((row[0] for row in rows), expected_ids)
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.ids) for row in stored_rows)
    )
    checksums = collect_sorted(
        read_checksums(spark, str(output_dir)), "start", "ids_crc32"
    )
    assert checksums == [
        (row.start, zlib.crc32(np.array(row.ids, "<u4"))) for row in stored_rows
    ]

    sequences = [
        sequence
        for entry in manifest
        for sequence in SequenceFile(output_dir / entry.file)
    ]
    assert all(
        len(ids) == len(mask) == layout.sequence_length and not ids.flags.owndata
        for ids, mask in sequences
    )
    unpadded = np.concatenate([ids[np.array(mask)] for ids, mask in sequences])
    assert unpadded.tolist() == [i for row in stored_rows for i in row.ids]
    with pytest.raises(FileExistsError):
        write_tokens(
            make_documents_df(spark, rows), str(output_dir), vocab_path, layout
        )


def test_document_can_span_record_batches_and_truncated_file_is_detected(
    spark, tmp_path, tokenizer_folder
):
    corpus_df = make_documents_df(
        spark, [(1, random_text(1, 3)), (2, " a" * 2_500_000), (3, "")]
    )
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        corpus_df,
        output_dir,
        f"{tokenizer_folder}/byte_bpe_50k.json",
        TokenLayout(0),
        order=[-F.col("doc_id")],
    )
    assert collect_sorted(read_checksums(spark, output_dir), "start", "doc_id") == [
        (0, 3),
        (1, 2),
        (2_500_002, 1),
    ]

    largest_file = max(
        (tmp_path / "tokens").glob("*.arrows"), key=lambda file: file.stat().st_size
    )
    assert len(set(SequenceFile(largest_file)[1000][0])) == 1
    first_batch = pa.ipc.open_stream(largest_file.read_bytes()).read_next_batch()
    with pa.ipc.new_stream(str(largest_file), first_batch.schema) as writer:
        writer.write_batch(first_batch)
    with pytest.raises(Exception, match="ids that were written"):
        read_checksums(spark, output_dir).collect()
