"""Queries that run each corpus operator with its production settings on a folder of ``<table>.parquet`` tables.

The tables are ``documents (doc_id, text, lang, source)``, ``benchmark (item_id, text)``,
``labels (doc_id, quality)`` and ``pages (page_id, url, html)``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstrata.llm.curriculum import MixSettings, plan_mix, assign_schedules_round_robin
from carstrata.llm.decontamination import find_leaks
from carstrata.llm.documents import in_fold
from carstrata.llm.host_rules import evaluate_documents
from carstrata.llm.html_extraction import extract_main_text
from carstrata.llm.language_id import fit_language_model, identify_languages
from carstrata.llm.near_duplicates import find_near_duplicate_groups
from carstrata.llm.quality_classifier import fit_quality_model, score_quality
from carstrata.llm.token_counts import count_tokens
from carstrata.llm.token_output import TokenLayout, read_checksums, write_tokens
from carstrata.llm.tokenizer import get_tokenizer_path
from carstrata.sources.datasets import get_archive_path
from carstrata.storage.scratch import new_scratch_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_LAYOUT = TokenLayout(end_id=0)

MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)
# Source weights at the start, middle and end of training. They average 5, 2 and 1, and shift the mix from
# high-weight to low-weight sources over time.
MIX_SCHEDULES = ((6, 5.5, 3), (2, 2, 2), (0.5, 0.75, 2))


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(get_archive_path(folder, table_name))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document for benchmark contamination and locate its best match."""
    matches = find_leaks(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    best_match = F.array_max(
        F.transform(
            "leaks", lambda leak: F.struct(leak["similarity"], leak.alias("leak"))
        )
    )["leak"]
    return matches.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        *(
            best_match[field].alias(field)
            for field in ("item_id", "similarity", "first_word", "n_words")
        ),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents held out from training."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(
        read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every document, and then its host, against the quality rules."""
    return evaluate_documents(read_corpus_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, folder, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in a scratch folder, then read back each one's location and checksum."""
    documents = read_corpus_table(spark, folder, "documents")
    output_path = new_scratch_folder(spark).path
    write_tokens(
        documents, output_path, get_tokenizer_path(TRAINING_TOKENIZER), TRAINING_LAYOUT
    )
    return read_checksums(spark, output_path)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, with a third of the documents held out from training."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    labels = (
        read_corpus_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scores = score_quality(documents, fit_quality_model(documents, labels))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "focus"
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how often and when each document is sampled during training, ordered by first occurrence."""
    documents = read_corpus_table(spark, folder, "documents")
    plan = plan_mix(
        documents, assign_schedules_round_robin(documents, MIX_SCHEDULES), MIX_SETTINGS
    )
    position_bounds = {
        "first_position": F.array_min("positions"),
        "last_position": F.array_max("positions"),
    }
    return (
        plan.withColumns(position_bounds)
        .drop("positions")
        .orderBy(F.asc_nulls_last("first_position"), "doc_id")
    )
