"""Count tokens per document from pre-token piece counts, without materializing each document's token ids.

Each document's pre-token frequencies are joined to the pre-tokens' piece counts, and the products are summed.
Word frequencies are heavily skewed, so the join is split in two. Piece counts for the most common pre-tokens are
broadcast and joined map-side, which keeps the hot keys out of the shuffle. The remaining frequencies are shuffled
by pre-token and joined in the task that counts that pre-token's pieces.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.llm.buffers import Texts
from carstrata.llm.documents import doc_id, text_or_empty
from carstrata.llm.tokenizer import Vocabulary, encoder_for
from carstrata.shipping import ship_package

# Sampling only determines whether a pre-token is broadcast or shuffled; it never affects the counts.
_SAMPLE_DOCUMENTS = 10_000
_MAX_COMMON_BYTES = 48
_CHUNK_BYTES = 2**23

# Each document has one row with its size and the token count of its common pre-tokens, plus one row per rare pre-token.
_FREQUENCY_SCHEMA = (
    "doc_id bigint, digest int, n_bytes bigint, pre_token binary, n bigint"
)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, max_common: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, matching the tokenizer library exactly.

    At most ``max_common`` short pre-tokens are broadcast. Null text is treated as empty and has no tokens. Special
    token strings follow the library's default handling. Duplicate rows and null ids are preserved.
    """
    spark = documents.sparkSession
    ship_package(spark)
    vocabulary = Vocabulary.read(spark, tokenizer_file)
    texts = documents.select(doc_id(), text_or_empty())
    common = spark.sparkContext.broadcast(
        _build_common_piece_counts(texts.select("text"), vocabulary, max_common)
    )
    return (
        texts.withColumn("digest", F.hash("text"))
        .mapInArrow(
            partial(_count_common_tokens, vocabulary, common), _FREQUENCY_SCHEMA
        )
        .withColumn("spread", F.when(F.isnull("pre_token"), F.hash("doc_id", "digest")))
        .hint("rebalance", "pre_token", "spread")
        .drop("spread")
        .sortWithinPartitions("pre_token")
        .mapInArrow(
            partial(_count_rare_tokens, vocabulary),
            "doc_id bigint, digest int, n_bytes bigint, n bigint",
        )
        .groupBy("doc_id", "digest")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum("n").alias("n"),
            F.count("n_bytes").alias("n_rows"),
        )
        .withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows")))
        .select("doc_id", "n_bytes", F.expr("n div n_rows").alias("n_tokens"))
    )


def _build_common_piece_counts(
    texts: DataFrame, vocabulary: Vocabulary, max_common: int
) -> pa.Table:
    """Build a lookup table of ``n_pieces`` for the most frequent ``pre_token`` values in a sample."""

    @F.arrow_udf("bigint")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(encoder_for(vocabulary).count(pre_tokens))

    return (
        texts.sample(min(1.0, _SAMPLE_DOCUMENTS / max(texts.count(), 1)), seed=0)
        .mapInArrow(
            partial(_count_pre_tokens, vocabulary), "pre_token binary, n bigint"
        )
        .filter(F.length("pre_token") <= _MAX_COMMON_BYTES)
        .groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
        .orderBy(F.desc("n"), "pre_token")
        .limit(max_common)
        .select("pre_token", count_pieces("pre_token").alias("n_pieces"))
        .toArrow()
        .combine_chunks()
    )


def _count_pre_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in Texts.of(batch["text"]).chunks(_CHUNK_BYTES):
            pre_tokens, _ = encoder_for(vocabulary).split(texts)
            distinct = pre_tokens.dictionary.cast(pa.binary())
            yield pa.record_batch(
                {"pre_token": distinct, "n": np.bincount(pre_tokens.indices)}
            )


def _count_common_tokens(
    vocabulary: Vocabulary, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``_FREQUENCY_SCHEMA`` rows per document: a token total for common pre-tokens, frequencies for rare ones."""
    for batch in batches:
        for start, texts in Texts.of(batch["text"]).chunks(_CHUNK_BYTES):
            pre_tokens, offsets = encoder_for(vocabulary).split(texts)
            distinct = pre_tokens.dictionary.cast(pa.binary())
            occurrences = (
                np.repeat(np.arange(len(texts)) << 32, np.diff(offsets))
                | pre_tokens.indices.to_numpy()
            )
            pairs, frequency = np.unique(occurrences, return_counts=True)
            doc_idx = pairs >> 32
            pre_token_idx = pairs & 0xFFFFFFFF

            common_counts = common.value["n_pieces"].take(
                pc.index_in(distinct, common.value["pre_token"])
            )
            n_pieces = common_counts.fill_null(-1).to_numpy()[pre_token_idx]
            is_rare = n_pieces < 0
            n_tokens = np.bincount(doc_idx, frequency * np.maximum(n_pieces, 0)).astype(
                np.int64
            )

            keys = batch.slice(start, len(texts)).select(["doc_id", "digest"])
            yield _with_columns(
                keys,
                n_bytes=texts.lengths,
                pre_token=pa.nulls(len(keys), pa.binary()),
                n=n_tokens,
            )
            rare = distinct.take(pre_token_idx[is_rare])
            keys = keys.take(doc_idx[is_rare])
            yield _with_columns(
                keys,
                n_bytes=pa.nulls(len(keys), pa.int64()),
                pre_token=rare,
                n=frequency[is_rare],
            )


def _count_rare_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert rare pre-token frequencies to token counts. The input is sorted by pre-token."""
    for batch in batches:
        pre_tokens = batch["pre_token"].dictionary_encode()
        n_pieces = pa.array(encoder_for(vocabulary).count(pre_tokens.dictionary)).take(
            pre_tokens.indices
        )
        yield _with_columns(
            batch.select(["doc_id", "digest", "n_bytes"]),
            n=pc.multiply(batch["n"], n_pieces.fill_null(1)),
        )


def _with_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True)) | columns
    )
