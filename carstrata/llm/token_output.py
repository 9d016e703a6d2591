"""Write a corpus as token ids for training, and read it back.

Documents are range-partitioned and sorted, unless already stored in order. Each task encodes its *runs* of
consecutive documents and streams them to files in the ``sequence_files`` format, whose names sort in document order.
A file is renamed to its final name only once complete, and a retried task writes identical bytes, so executor loss
never commits partial output. The ``_manifest`` Parquet table is written last and lists the files in order.
"""

import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carstrata.llm.buffers import Texts, as_bytes, counts_to_offsets
from carstrata.llm.documents import doc_id, text_or_empty
from carstrata.llm.sequence_files import (
    EncodedDocuments,
    pack_sequences,
    sequence_schema,
    unpack_documents,
)
from carstrata.llm.tokenizer import Vocabulary, encoder_for
from carstrata.shipping import ship_package
from carstrata.storage.location import Location

_MANIFEST_DIR = "_manifest"
_FILE_STATS_SCHEMA = (
    "file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)
_CHUNK_BYTES = 2**21
# Each Python worker caches token ids for up to this many short pre-tokens, using about 25 MB.
_MAX_REMEMBERED = 650_000
_MAX_REMEMBERED_BYTES = 32


@dataclass(frozen=True)
class TokenLayout:
    """Token file layout. ``end_id`` ends documents and pads the last sequence; files roll over at ``file_ids`` ids."""

    end_id: int
    sequence_length: int = 2048
    file_ids: int = 2**28


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    layout: TokenLayout,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Write token ids to a new folder, sorted by ``order`` and then by document id, and return the manifest.

    The folder must be accessible to both Spark and PyArrow on every executor. Token ids are 16-bit if they all fit,
    otherwise 32-bit. Null text is treated as empty and produces only the end id. Null document ids sort last, ties
    are broken by a hash of the text, and duplicate rows are preserved. Empty input produces no token files.
    """
    # Rows that tie through the text hash are interchangeable. Salting with the partition id splits up hot keys.
    sort_key = F.struct(
        *order,
        F.isnull("doc_id"),
        doc_id(),
        F.xxhash64(text_or_empty()),
        F.spark_partition_id(),
    )
    runs = (
        documents.select(sort_key.alias("place"), doc_id(), text_or_empty())
        .repartitionByRange("place")
        .sortWithinPartitions("place")
        .select(
            F.format_string("%08d", F.spark_partition_id()).alias("run"),
            "doc_id",
            "text",
        )
    )
    return _write_token_files(runs, folder, tokenizer_file, layout)


def write_tokens_as_stored(
    documents: DataFrame, folder: str, tokenizer_file: str, layout: TokenLayout
) -> DataFrame:
    """Like ``write_tokens``, but preserve the row order of a sorted table's numbered Parquet files.

    A plain file scan is encoded map-side, without shuffling any text. Transformed input is sorted back into storage
    order, and input that isn't backed by Parquet files is sorted by document id.
    """
    try:
        metadata = documents.metadataColumn("_metadata")
        file = F.struct(
            F.length(metadata["file_name"]),
            metadata["file_name"],
            metadata["file_path"],
        ).alias("file")
        block_start = metadata["file_block_start"].alias("block")
        row_index = metadata["row_index"].alias("row")
        df = documents.select(file, block_start, row_index, doc_id(), text_or_empty())
    except AnalysisException:
        return write_tokens(documents, folder, tokenizer_file, layout)
    if not _is_plain_scan(documents):
        return write_tokens(
            df, folder, tokenizer_file, layout, [F.col("file"), F.col("row")]
        )
    # The broadcast lookup table takes 12 bytes per file, far less than Spark's own file listing.
    file_number = F.row_number().over(Window.orderBy("file")) - 1
    lookup = (
        df.select("file")
        .distinct()
        .select(F.xxhash64("file").alias("file_hash"), file_number.alias("number"))
    )
    numbered = df.join(
        F.broadcast(lookup), F.xxhash64("file") == F.col("file_hash"), "left"
    )
    runs = numbered.select(
        F.format_string("%08d-%013d", "number", "block").alias("run"), "doc_id", "text"
    )
    return _write_token_files(runs, folder, tokenizer_file, layout)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``n_documents``, ``n_tokens``, ``n_sequences`` and ``start`` (global token offset) for each ``file``."""
    part_files = Location(spark, folder) / _MANIFEST_DIR / "*.parquet"
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, start bigint").parquet(
        part_files.path
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each stored document."""
    return _read_documents(spark, folder, "ids", "array<bigint>", _to_id_lists)


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_tokens``, but replace the ids with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""
    return _read_documents(spark, folder, "ids_crc32", "bigint", _compute_checksums)


class _DocumentEncoder:
    """Encodes texts by distinct pre-token, caching the first ones seen because they tend to be the most common."""

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        self.encoder = encoder_for(vocabulary)
        self.end_id = end_id
        self.id_type = np.dtype(
            np.uint16 if max(self.encoder.n_ids - 1, end_id) < 2**16 else np.uint32
        )
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, doc_ids: pa.Array, texts: Texts) -> EncodedDocuments:
        """Encode each text as token ids followed by the end id."""
        pre_tokens, offsets = self.encoder.split(texts)
        packed = pa.concat_arrays(
            [self._packed_ids(pre_tokens.dictionary), self._pack([[self.end_id]])]
        )
        indices = np.insert(pre_tokens.indices.to_numpy(), offsets[1:], len(packed) - 1)
        stream = Texts.of(packed.take(indices))
        lengths = (
            np.diff(stream.offsets[offsets + np.arange(len(offsets))])
            // self.id_type.itemsize
        )
        return EncodedDocuments(doc_ids, lengths, stream.data.view(self.id_type))

    def _packed_ids(self, distinct_pre_tokens: pa.Array) -> pa.Array:
        """Return the serialized token ids of each pre-token, encoding only the cache misses."""
        positions = pc.index_in(self._known, distinct_pre_tokens)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(distinct_pre_tokens)), hit_idx)
        uncached = distinct_pre_tokens.take(miss_idx)
        uncached_ids = self._pack(self.encoder.encode(as_bytes(uncached)))
        ids = pa.concat_arrays(
            [self._known_ids.filter(positions.is_valid()), uncached_ids]
        )
        if free_slots := _MAX_REMEMBERED - len(self._known):
            cacheable_idx = np.flatnonzero(
                pc.binary_length(uncached).to_numpy() <= _MAX_REMEMBERED_BYTES
            )[:free_slots]
            self._known = pa.concat_arrays([self._known, uncached.take(cacheable_idx)])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, uncached_ids.take(cacheable_idx)]
            )
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _pack(self, id_lists: Iterable[list[int]]) -> pa.Array:
        return pa.array(
            [array(self.id_type.char, ids).tobytes() for ids in id_lists],
            pa.large_binary(),
        )


_get_document_encoder = lru_cache(maxsize=1)(_DocumentEncoder)


def _is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan is only a file scan, so that each task reads whole blocks in storage order."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def _write_token_files(
    runs: DataFrame, folder: str, tokenizer_file: str, layout: TokenLayout
) -> DataFrame:
    """Encode and write ``(run, doc_id, text)`` rows. Each run must be contiguous within a single partition."""
    spark = runs.sparkSession
    ship_package(spark)
    vocabulary = Vocabulary.read(spark, tokenizer_file)
    target = Location(spark, folder)
    if target.children("*"):
        raise FileExistsError(f"{target} isn't empty")
    target.make_folder()
    file_stats = runs.mapInArrow(
        partial(_write_runs, target.path, vocabulary, layout), _FILE_STATS_SCHEMA
    )
    # An unpartitioned window is fine here: there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_stats.withColumn("start", start).write.parquet((target / _MANIFEST_DIR).path)
    return read_manifest(spark, folder)


def _write_runs(
    folder: str,
    vocabulary: Vocabulary,
    layout: TokenLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents and yield a ``_FILE_STATS_SCHEMA`` row for each file."""
    for run, run_batches in groupby(
        _split_batches_by_run(batches), lambda batch: batch["run"][0].as_py()
    ):
        yield from _write_run(
            folder,
            run,
            _get_document_encoder(vocabulary, layout.end_id),
            layout,
            run_batches,
        )
    # The Python worker is reused across stages, and its memory counts against the executor's limit even while idle.
    pa.default_memory_pool().release_unused()


def _split_batches_by_run(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["run"]).run_ends.to_pylist()]
        ):
            yield batch.slice(start, end - start)


def _write_run(
    folder: str,
    run: str,
    encoder: _DocumentEncoder,
    layout: TokenLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = sequence_schema(layout.sequence_length, encoder.id_type)
    fs, path = _resolve_file_system(folder)
    chunks = (
        encoder.encode(batch["doc_id"].slice(start, len(texts)), texts)
        for batch in batches
        for start, texts in Texts.of(batch["text"]).chunks(
            min(_CHUNK_BYTES, layout.file_ids)
        )
    )
    for file_number, first_chunk in enumerate(chunks):
        file_name = f"tokens-{run}-{file_number:06d}.arrows"
        temp_path = f"{path}/_{file_name}.{uuid.uuid4().hex}"
        counts = np.zeros(3, np.int64)
        file_chunks = _take_chunks_until_full(
            chain([first_chunk], chunks), layout.file_ids
        )
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
            sink, schema
        ) as writer:
            for batch in pack_sequences(file_chunks, schema, layout.end_id):
                writer.write_batch(batch)
                counts += (
                    len(batch["documents"].values),
                    batch["attention_mask"].values.true_count,
                    len(batch),
                )
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            [[file_name], *counts[:, None]],
            ["file", "n_documents", "n_tokens", "n_sequences"],
        )


def _take_chunks_until_full(
    chunks: Iterator[EncodedDocuments], token_budget: int
) -> Iterator[EncodedDocuments]:
    while token_budget > 0 and (chunk := next(chunks, None)):
        token_budget -= len(chunk.ids)
        yield chunk


def _read_documents(
    spark: SparkSession,
    folder: str,
    col_name: str,
    col_type: str,
    transform: Callable[[EncodedDocuments], pa.Array],
) -> DataFrame:
    """Read each document's id, offset and token count, plus a column that ``transform`` derives from its token ids."""
    ship_package(spark)
    url = Location(spark, folder).path

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(url)
        for entry in chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            start = entry["start"]
            with fs.open_input_stream(f"{path}/{entry['file']}") as source:
                for chunk in unpack_documents(pa.ipc.open_stream(source)):
                    columns = [
                        chunk.doc_ids,
                        start + counts_to_offsets(chunk.lengths)[:-1],
                        chunk.lengths,
                        transform(chunk),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", col_name]
                    )
                    start += len(chunk.ids)
            if start != entry["start"] + entry["n_tokens"]:
                raise OSError(
                    f"{entry['file']} doesn't hold the {entry['n_tokens']} ids that were written"
                )

    manifest = read_manifest(spark, folder)
    partitioned = manifest.repartition(max(manifest.count(), 1))
    return partitioned.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, {col_name} {col_type}",
    )


def _to_id_lists(chunk: EncodedDocuments) -> pa.Array:
    return pa.ListArray.from_arrays(
        counts_to_offsets(chunk.lengths).astype(np.int32), chunk.ids.astype(np.int64)
    )


def _compute_checksums(chunk: EncodedDocuments) -> pa.Array:
    ids = chunk.ids.astype("<u4")
    return pa.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(counts_to_offsets(chunk.lengths))
        ],
        pa.int64(),
    )


def _resolve_file_system(url: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URL, which is not percent-encoded."""
    scheme, _, rest = url.partition(":")
    if scheme == "file":
        return LocalFileSystem(), f"/{rest.lstrip('/')}"
    authority, _, path = rest.removeprefix("//").partition("/")
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, f"{root.rstrip('/')}/{path}"
