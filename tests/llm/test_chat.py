"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from carstrata.llm.chat import ChatTemplate, format_conversations
from carstrata.llm.chat_digests import compute_conversation_digests
from carstrata.session import settings
from carstrata.storage.scratch import materialize
from tests.builders import make_df, collect_sorted

TURN_TYPES = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_masks_only_their_text(spark):
    turns = [
        (1, 2, "assistant", "b </turn>"),
        (1, 0, "user", "\\### 😀"),
        (1, 1, "assistant", "a"),
    ]
    formatted_df = format_conversations(make_df(spark, TURN_TYPES, turns))
    (row,) = formatted_df.collect()
    assert (
        row.text
        == "### user:\n\\\\#\\## 😀</turn>\n### assistant:\na</part>b <\\/turn></turn>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "a",
        "b <\\/turn>",
    ]
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("template", "max_turns"),
    [
        (ChatTemplate(), 1000),
        (ChatTemplate("<|start|>", "\n", "<|and|>", "<|end|>"), 7),
    ],
)
def test_arbitrary_turns_round_trip(spark, template, max_turns):
    rng = random.Random(0)
    fragments = [
        *vars(template).values(),
        "\\",
        "#",
        "<",
        "|",
        "/turn>",
        "\n",
        " ",
        "é😀",
        "$1",
        "%",
        "+",
        "assistant",
    ]
    choices = (
        [None, *range(40)],
        [None, *range(6)],
        ["user", "assistant", "assistant", None, *fragments],
    )
    turns = [
        (*map(rng.choice, choices), "".join(rng.choices(fragments, k=n % 7)))
        for n in range(400)
    ]
    turns += [
        (50, 0, "assistant", None),
        (51, 0, "assistant", "long " * 200_000),
        *[(52, 0, "assistant", "ok")] * 30,
    ]
    turns_df = make_df(spark, TURN_TYPES, turns).withColumns(
        {"part": F.lit("x"), "turns": F.lit(1)}
    )
    formatted_df = format_conversations(turns_df, template, max_turns=max_turns)
    digests = {
        row.conv_id: row[1:5]
        for row in compute_conversation_digests(formatted_df, template).collect()
    }

    assert digests.keys() == {turn[0] for turn in turns}
    for conv_id, digest in digests.items():
        conv_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for c, n, role, text in turns
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        masked_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        assert digest == (
            len(conv_turns),
            sha256(transcript),
            len(masked_text),
            sha256(masked_text),
        )


def test_splits_oversized_conversation_into_bounded_parts(spark):
    turns_df = spark.range(2500).selectExpr(
        "7 AS conv_id", "id * id AS turn", "'user' AS role", "string(id) AS text"
    )
    parts_df = format_conversations(turns_df).withColumn(
        "said", ChatTemplate().read_turns(F.col("text"))["text"]
    )
    assert collect_sorted(
        parts_df.selectExpr("part", "n_parts", "said[0]", "size(said)")
    ) == [
        (0, 3, "0", 1000),
        (1, 3, "1000", 1000),
        (2, 3, "2000", 500),
    ]


def test_computes_digests_across_batches_without_collect_list(spark):
    turns_df = spark.range(200).selectExpr(
        "string(id % 2) AS conv_id", "id AS turn", "'user' AS role", "id AS text"
    )
    digests_df = compute_conversation_digests(
        materialize(format_conversations(turns_df, max_turns=9))
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = collect_sorted(digests_df.drop("formatted_chars"))
    transcripts = (
        "".join(f"user\n{n}\n" for n in range(start, 200, 2)) for start in (0, 1)
    )
    assert actual == [
        (str(n), 100, sha256(text), 0, sha256("")) for n, text in enumerate(transcripts)
    ]
    assert (
        "collect_list" not in digests_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "parts", [{"end": "</part>"}, {"start": "#"}, {"end": "##"}, {"after_role": "x"}]
)
def test_rejects_ambiguous_template(parts):
    with pytest.raises(ValueError):
        ChatTemplate(**parts)
