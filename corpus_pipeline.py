"""Turn raw documents into training token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
All but the last preserve their input columns, regardless of name. Every stage accepts empty input,
nulls in any column and duplicate rows; see the underlying operator for how these are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstrata.llm.curriculum import mix_documents, assign_schedules_round_robin
from carstrata.llm.decontamination import drop_contaminated
from carstrata.llm.host_rules import drop_rejected
from carstrata.llm.near_duplicates import drop_near_duplicates
from carstrata.llm.queries import (
    MIX_SETTINGS,
    MIX_SCHEDULES,
    TRAINING_LAYOUT,
    TRAINING_TOKENIZER,
    read_corpus_table,
)
from carstrata.llm.token_output import read_checksums, write_tokens_as_stored
from carstrata.llm.tokenizer import get_tokenizer_path
from carstrata.storage.scratch import materialize, new_scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null text), too repetitive, or from rejected hosts."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet per-source targets, and sort them into training order."""
    return mix_documents(
        docs, assign_schedules_round_robin(docs, MIX_SCHEDULES), MIX_SETTINGS
    )


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize every row in storage order and write the tokens to ``output`` or a new scratch directory.

    Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` read back from the files, plus the output ``folder``.
    """
    output_dir = output or new_scratch_folder(spark).path
    write_tokens_as_stored(
        docs, output_dir, get_tokenizer_path(TRAINING_TOKENIZER), TRAINING_LAYOUT
    )
    return read_checksums(spark, output_dir).withColumn("folder", F.lit(output_dir))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_kwargs = {"output": output} if stage is write_token_files else {}
        docs = materialize(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs
