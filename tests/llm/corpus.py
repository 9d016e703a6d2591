"""Small test corpora. All texts, hosts and languages are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "source": "string",
    "lang": "string",
}

# Column names the operators use internally, included to test for name collisions.
CLASHING_NAMES = "key row size kept host position fingerprint leaks label place start score n_words first.word".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two words",
    " Leading and  double spaces, trailing too  ",
    "\nÉ É   x  y　\n\nz\x85 \x1c a ▁ ▁▁ b\r\n\r\n",
    "字 😀 ﬁn İ ß <|endoftext|> <s> a</s>\x00 it's 12 345 #*$%&|<>",
    "same line\nsame line\n \n \nsame line \nsame line",
    "x" * 5000,
]


def random_text(seed: int, n_words: int = 80, letters: str = "abcdefghijklmnop") -> str:
    """Generate words of random letters, deterministically for the given arguments."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, a very long text, and duplicate texts, rows and IDs."""
    rows = [
        (doc_id, text, "a" if doc_id % 2 else None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, random_text(20, 40_000), "b"),
        (21, random_text(21), "a"),
        (-22, random_text(21), ""),
        (None, random_text(23), "b"),
    ]
    return [
        *rows,
        (24, random_text(24), "b"),
        (24, random_text(24), "b"),
        (24, random_text(25), "b"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``DOCUMENT_TYPES`` DataFrame with extra ``CLASHING_NAMES`` columns. Rows may omit trailing fields."""
    df = make_df(
        spark, DOCUMENT_TYPES, (dict(zip(DOCUMENT_TYPES, row)) for row in rows)
    )
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})
