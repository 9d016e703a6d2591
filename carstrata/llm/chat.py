"""Conversation formatting that produces training text and a loss mask using only native Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged into a block,
and the blocks are concatenated. Control strings in the text are escaped, which prevents turn injection and lets
the original turns be recovered exactly.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstrata.llm.documents import text_or_empty
from carstrata.operators.joins import skewed_join, skewed_left_join
from carstrata.operators.ordering import with_global_rank
from carstrata.storage.scratch import materialize

_TURN_ORDER = ("lacks_turn", "turn", "role", "text")
_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to render and parse conversations.

    A block consists of ``start``, the role, ``after_role``, its texts separated by ``joint``, ``end`` and a newline.
    Text is escaped by doubling backslashes and inserting one after the first character of each ``start``, ``joint``
    and ``end``. The role is percent-encoded, which leaves ordinary names unchanged.
    """

    start: str = "### "
    after_role: str = ":\n"
    joint: str = "</part>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = (self.start, self.joint, self.end)
        if len(set(markers)) < 3 or any(
            len(marker) < 2 or "\\" in marker for marker in markers
        ):
            raise ValueError(
                "control strings must differ, and have two or more characters but no backslash"
            )
        if any(
            marker.endswith(marker[:n])
            for marker in (self.joint, self.end)
            for n in range(1, len(marker))
        ):
            raise ValueError(
                "joint and end can't finish as they begin, or the end of a text could complete them"
            )
        if not re.match(r"[^\w.*%+-]", self.after_role):
            raise ValueError(
                "after_role must begin with a character that no encoded role has"
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in (self.start, self.joint, self.end)
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def heading(self, role: Column) -> Column:
        """Render the role header that precedes a block's texts."""
        return F.concat(F.lit(self.start), F.url_encode(role), F.lit(self.after_role))

    def render(self, block: Column) -> Column:
        """Render a block from its ``role`` and already escaped ``texts``."""
        return F.concat(
            self.heading(block["role"]),
            F.array_join(block["texts"], self.joint),
            F.lit(f"{self.end}\n"),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the ``role`` and ``text`` of each original turn."""

        def parse_block(header_and_body: Column) -> Column:
            role = F.url_decode(
                F.substr(header_and_body[0], F.lit(len(self.start) + 1))
            )
            texts = F.split(header_and_body[1], re.escape(self.joint))
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        blocks = F.array_remove(F.split(formatted, re.escape(f"{self.end}\n")), "")
        split_blocks = F.transform(
            blocks, lambda block: F.split(block, re.escape(self.after_role), 2)
        )
        return F.flatten(F.transform(split_blocks, parse_block))

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape each span of the formatted text."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                F.substr(formatted, span["start"] + 1, span["length"])
            ),
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 1000,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training text with loss spans.

    The output columns are ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``. Each span holds the
    zero-based ``start`` and ``length``, in code points, of the text of one turn whose role is in ``loss_roles``.
    Each conversation produces one row, unless it exceeds ``max_turns`` turns, in which case it is split into parts
    that are numbered from 0 and formatted in parallel.

    Turns are ordered by turn number, nulls last, with ties broken by role and text; duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("lacks_turn"),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
    )
    return (
        _assign_parts(keyed_df, max_turns)
        .groupBy("conversation", "part", "n_parts")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
        .withColumn("blocks", _merge_consecutive_turns(F.col("turns"), template))
        .withColumn(
            "text",
            F.array_join(
                F.transform("blocks", lambda block: template.render(block)), ""
            ),
        )
        .withColumn("loss_spans", _loss_spans(F.col("blocks"), template, loss_roles))
        .select("conversation.conv_id", "part", "n_parts", "text", "loss_spans")
    )


def _assign_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's ``part`` and its conversation's ``n_parts``. Only turns of long conversations are ranked."""
    n_parts = F.ceil(F.count("*") / max_turns).cast("int").alias("n_parts")
    long_conversations_df = materialize(
        turns_df.groupBy("conversation").agg(n_parts).filter("n_parts > 1")
    )
    single_part_cols = {"part": F.lit(0), "n_parts": F.lit(1)}
    if long_conversations_df.isEmpty():
        return turns_df.withColumns(single_part_cols)
    flagged_df = skewed_left_join(
        turns_df, long_conversations_df, ["conversation"], "is_long"
    )
    # Duplicate rows are interchangeable, so any materialized id works as a tiebreaker.
    long_turns_df = materialize(
        flagged_df.filter("is_long").withColumn("copy", F.monotonically_increasing_id())
    )
    ranked_df = materialize(
        with_global_rank(long_turns_df, ["conversation", *_TURN_ORDER, "copy"])
    )
    first_ranks_df = materialize(
        ranked_df.groupBy("conversation").agg(F.min("rank").alias("first_rank"))
    )
    part = F.floor((F.col("rank") - F.col("first_rank")) / max_turns).cast("int")
    multi_part_df = skewed_join(ranked_df, first_ranks_df, ["conversation"]).withColumn(
        "part", part
    )
    single_part_df = flagged_df.filter(~F.col("is_long")).withColumns(single_part_cols)
    return single_part_df.union(multi_part_df.select(*single_part_df.columns))


def _merge_consecutive_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge consecutive same-role turns into blocks of a ``role`` and its escaped ``texts``. Turns must be sorted."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        is_same_role = last_block["role"].eqNullSafe(turn["role"])
        texts = F.concat(
            F.when(is_same_role, last_block["texts"]).otherwise(F.array()),
            F.array(template.escape(turn["text"])),
        )
        completed_blocks = F.slice(blocks, 1, F.size(blocks) - is_same_role.cast("int"))
        return F.concat(
            completed_blocks,
            F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(turns, F.array().cast(_BLOCKS_TYPE), append_turn)


def _loss_spans(
    blocks: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Compute the spans of the rendered output that contain text from ``loss_roles``."""

    def measure_block(block: Column) -> Column:
        def measure_text(text: Column, i: Column) -> Column:
            markup_length = F.when(
                i == 0,
                len(template.end) + 1 + F.length(template.heading(block["role"])),
            )
            return F.struct(
                markup_length.otherwise(len(template.joint)).alias("gap"),
                F.length(text).alias("length"),
                block["role"].isin(*loss_roles).alias("is_masked"),
            )

        return F.transform(block["texts"], measure_text)

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["end"] + segment["gap"]
        span = F.struct(start.alias("start"), segment["length"].alias("length"))
        spans = F.when(
            segment["is_masked"], F.concat(acc["spans"], F.array(span))
        ).otherwise(acc["spans"])
        return F.struct((start + segment["length"]).alias("end"), spans.alias("spans"))

    # A block's gap includes the previous block's terminator. The first block has none, so start at a negative offset.
    initial = F.struct(
        F.lit(-len(template.end) - 1).alias("end"),
        F.array().cast(_SPANS_TYPE).alias("spans"),
    )
    segments = F.flatten(F.transform(blocks, measure_block))
    return F.aggregate(
        segments,
        initial.cast(f"struct<end: int, spans: {_SPANS_TYPE}>"),
        accumulate_spans,
        lambda acc: acc["spans"],
    )
