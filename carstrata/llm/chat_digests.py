"""Content digests of formatted conversations, used to reconcile an export with its source.

Single-part conversations are hashed without a shuffle. SHA-256 is sequential, so the parts of longer conversations
are parsed in parallel and then streamed, in order, through an incremental hash. They are never collected in memory.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from carstrata.llm.chat import ChatTemplate
from carstrata.shipping import ship_package

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
# Maps each digest column to the binary column it hashes.
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "masked"}
_OUTPUT_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and digests of the turns and masked text in ``format_conversations`` output.

    A turn is hashed as its role and text, each followed by a newline. A conversation without masked text gets the
    digest of empty input. A null ``conv_id`` is treated as a regular key, and an empty DataFrame produces no rows.
    """
    ship_package(formatted_df.sparkSession)
    parts_df = _parse_parts(formatted_df, template)
    digest_cols = {
        name: F.sha2(source_col, 256)
        for name, source_col in _DIGEST_SOURCE_COLUMNS.items()
    }
    single_part_df = (
        parts_df.where("n_parts = 1").withColumns(digest_cols).select(*_OUTPUT_COLUMNS)
    )
    sorted_parts_df = (
        parts_df.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = single_part_df.schema.toNullable()
    return single_part_df.union(
        sorted_parts_df.mapInArrow(
            partial(_digest_sorted_parts, to_arrow_schema(schema)), schema
        )
    )


def _parse_parts(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse each part into its ``_COUNT_COLUMNS`` and binary ``transcript`` and ``masked`` columns."""
    masked_text = F.array_join(
        template.read_spans(F.col("text"), F.col("loss_spans")), ""
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return formatted_df.withColumns(
        {"turns": template.read_turns(F.col("text")), "masked": masked_text}
    ).select(
        "conv_id",
        "part",
        "n_parts",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        F.array_join(lines, "").cast("binary").alias("transcript"),
        F.col("masked").cast("binary"),
    )


def _digest_sorted_parts(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of counts and digests per conversation. Input must be sorted by ``conv_id`` and ``part``."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts, hashers = Counter(), {
            name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
        }
        for part in conv_parts:
            counts.update({name: part[name] for name in _COUNT_COLUMNS})
            for name, source_col in _DIGEST_SOURCE_COLUMNS.items():
                hashers[name].update(part[source_col])
        hex_digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **hex_digests}], schema
        )
