"""Arrow stream files of fixed-length token sequences, each written by one task and read by a training process.

Documents are concatenated and split into sequences, one per row:

- ``input_ids``: a fixed-size list of unsigned integers;
- ``attention_mask``: a fixed-size list of booleans, false only for the padding after a file's last document;
- ``documents``: the ``doc_id`` and ``offset`` of each document that starts in the sequence.

All record batches in a file except the last have the same row count. Files are uncompressed, so memory mapping gives
zero-copy access to any sequence without reading the others.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carstrata.llm.buffers import counts_to_offsets

_BATCH_IDS = 2**20


class EncodedDocuments(NamedTuple):
    """A batch of tokenized documents: their ``doc_ids``, token counts and concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def sequence_schema(sequence_length: int, id_type: np.dtype) -> pa.Schema:
    """Return the Arrow schema for a file with ``sequence_length`` tokens per sequence."""
    return pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "documents": pa.list_(
                pa.struct({"doc_id": pa.int64(), "offset": pa.int32()})
            ),
        }
    )


def pack_sequences(
    chunks: Iterable[EncodedDocuments], schema: pa.Schema, pad_id: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents into fixed-length sequences and yield the record batches for one file."""
    list_type = schema.field("input_ids").type
    batch_tokens = max(1, _BATCH_IDS // list_type.list_size) * list_type.list_size
    token_ids = np.empty(0, list_type.value_type.to_pandas_dtype())
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    for chunk in chunks:
        doc_ids = pa.concat_arrays([doc_ids, chunk.doc_ids])
        starts = np.append(
            starts, len(token_ids) + counts_to_offsets(chunk.lengths)[:-1]
        )
        token_ids = np.append(token_ids, chunk.ids)
        while len(token_ids) >= batch_tokens:
            n_starts = starts.searchsorted(batch_tokens)
            yield _build_record_batch(
                schema,
                token_ids[:batch_tokens],
                doc_ids[:n_starts],
                starts[:n_starts],
                pad_id,
            )
            token_ids = token_ids[batch_tokens:]
            doc_ids = doc_ids[n_starts:]
            starts = starts[n_starts:] - batch_tokens
    if len(token_ids):
        yield _build_record_batch(schema, token_ids, doc_ids, starts, pad_id)


def unpack_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedDocuments]:
    """Yield complete documents with the padding removed. This is the inverse of ``pack_sequences``."""
    pending, n_pending = [], 0
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    for batch in batches:
        doc_entries = batch["documents"].flatten()
        row_indices = batch["documents"].value_parent_indices().to_numpy()
        offsets = (
            row_indices * batch["input_ids"].type.list_size
            + doc_entries.field("offset").to_numpy()
        )
        doc_ids = pa.concat_arrays([doc_ids, doc_entries.field("doc_id")])
        starts = np.append(starts, n_pending + offsets)
        pending.append(
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        n_pending += len(pending[-1])
        # Keep the last document buffered, since it may continue in the next batch.
        if len(starts) > 1:
            complete, remainder = np.split(np.concatenate(pending), starts[-1:])
            yield EncodedDocuments(doc_ids[:-1], np.diff(starts), complete)
            pending = [remainder]
            n_pending = len(remainder)
            doc_ids = doc_ids[-1:]
            starts = np.zeros(1, np.int64)
    if pending:
        yield EncodedDocuments(doc_ids, np.array([n_pending]), np.concatenate(pending))


class SequenceFile:
    """A memory-mapped, random-access reader for a local sequence file."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(str(path))))
        self._n_sequences = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        batch_index, row_index = divmod(
            range(self._n_sequences)[index], len(self._batches[0])
        )
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


def _build_record_batch(
    schema: pa.Schema,
    token_ids: np.ndarray,
    doc_ids: pa.Array,
    starts: np.ndarray,
    pad_id: int,
) -> pa.RecordBatch:
    sequence_length = schema.field("input_ids").type.list_size
    padding = (0, -len(token_ids) % sequence_length)
    padded = np.pad(token_ids, padding, constant_values=pad_id)
    mask = np.pad(np.ones(len(token_ids), bool), padding)
    doc_entries = pa.StructArray.from_arrays(
        [doc_ids, (starts % sequence_length).astype(np.int32)], ["doc_id", "offset"]
    )
    list_offsets = starts.searchsorted(
        np.arange(0, len(padded) + 1, sequence_length)
    ).astype(np.int32)
    columns = [
        pa.FixedSizeListArray.from_arrays(values, sequence_length)
        for values in (padded, mask)
    ]
    return pa.record_batch(
        [*columns, pa.ListArray.from_arrays(list_offsets, doc_entries)], schema=schema
    )
