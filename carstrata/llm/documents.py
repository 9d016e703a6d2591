"""Document column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_KEY_TYPE = "struct<lacks_id: boolean, doc_id: bigint, digest: bigint>"


def doc_id() -> Column:
    """Return the document id cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(*content_columns: str) -> Column:
    """Build a ``key`` for joining results back to their source rows, even when ids are null or duplicated.

    The key combines the id with a hash of the content columns. Keys sort by id, nulls last, and are never null.
    """
    digest = F.xxhash64(
        *(
            expr
            for name in content_columns
            for expr in (F.isnull(name), text_or_empty(name))
        )
    )
    # Match the schema of stored keys. With non-nullable fields, a join would cast the stored keys and reshuffle them.
    return F.struct(F.isnull("doc_id"), doc_id(), digest).cast(_KEY_TYPE).alias("key")


def to_keyed_rows(documents: DataFrame, *content_columns: str) -> DataFrame:
    """Return each document's ``key`` and its full ``row``, nested in a struct to avoid column name collisions."""
    return documents.select(document_key(*content_columns), F.struct("*").alias("row"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return F.coalesce(F.crc32(doc_id().cast("string")) % n_folds == fold, F.lit(False))
