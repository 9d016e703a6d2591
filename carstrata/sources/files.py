"""Streaming and batch readers for file sources."""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carstrata.functions.csv_lines import parse_csv_fields
from carstrata.functions.numbers import narrowest_type, type_width, try_cast_text
from carstrata.functions.text import is_not_blank
from carstrata.schemas import SPEC_TYPES
from carstrata.session import read_with_conf, get_max_partition_bytes
from carstrata.storage.location import Location
from carstrata.storage.scratch import materialize

# By default, Spark ignores files more than a week older than the newest one, such as a
# late-arriving file copied with its original modification time.
_FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROWS_PER_TASK = 2**33
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# A stream may be created before all executors have registered.
_MIN_LISTING_TASKS = 32
# Cached or shuffled records are roughly five times their size in Parquet.
_PARQUET_BYTES_PER_TASK = 16 * 2**20


@dataclass(frozen=True)
class BatchLimit:
    """Maximum input size per micro-batch.

    A backlog is processed incrementally, so an interruption loses at most one batch of work.
    ``max_files``, if set, takes precedence over ``max_bytes``.
    """

    max_bytes: int = 2**40
    max_files: int | None = None

    def options(self) -> dict[str, int]:
        """Return the limit as Spark file source options."""
        return (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )


# A terabyte is at least 8,000 splits, enough to keep a thousand executors busy.
DEFAULT_LIMIT = BatchLimit()


def stream_lines(
    spark: SparkSession, path: str, limit: BatchLimit = DEFAULT_LIMIT
) -> DataFrame:
    """Stream lines from existing and new files under a path, with file path, arrival time and split offset."""
    options = _FILE_STREAM_OPTIONS | limit.options()
    return read_with_conf(
        spark,
        _get_listing_conf(spark),
        lambda session: _with_file_metadata(
            session.readStream.options(**options).text(path)
        ),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from existing files under a path. Batch equivalent of ``stream_lines``."""
    return read_with_conf(
        spark,
        _get_listing_conf(spark),
        lambda session: _with_file_metadata(
            session.read.text(path, recursiveFileLookup=True)
        ),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines``, adding a 1-based ``line_no`` within each file.

    A large file is read by many tasks, each of which can only number its own split. Cumulative line counts
    then give each split's offset. The lines are materialized in between so that both steps see the same splits.
    """
    lines_df = materialize(
        read_lines(spark, path).withColumn("position", line_position())
    )
    split_keys = ["file_path", "split_start"]
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(*split_keys, (last_line_no - F.col("last_position")).alias("shift"))
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return lines_df.join(offsets_df, split_keys).select(
        "file_path", line_no, "arrived_at", "line_text"
    )


def to_file_url(spark: SparkSession, path: str) -> str:
    """Convert a path to the full, percent-encoded URL used in ``file_path``. URLs are returned unchanged."""
    return path if ":/" in path else Location(spark, path).url


def line_position() -> Column:
    """Return a position that increases within each file at scan time. It may start at any value and have gaps."""
    # A task has fewer rows than a split has bytes, so positions never overlap with the next split's.
    return F.col("split_start") + F.monotonically_increasing_id() % _ROWS_PER_TASK


def stream_parquet(
    spark: SparkSession, path: str, schema: str, limit: BatchLimit = DEFAULT_LIMIT
) -> DataFrame:
    """Stream a Parquet file or directory using small input splits."""
    options = _FILE_STREAM_OPTIONS | limit.options()
    return read_with_conf(
        spark,
        _get_small_split_conf(spark),
        lambda session: session.readStream.load(path, "parquet", schema, **options),
    )


def read_parquet(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet files or directories using the same split size as ``stream_parquet``."""
    return read_with_conf(
        spark,
        _get_small_split_conf(spark),
        lambda session: session.read.schema(schema).parquet(*paths),
    )


def read_catalogue(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read vehicle specifications from a CSV file or directory, taking column names from the shared header.

    Every line except headers and blank lines produces a row. Known columns have fixed types, and invalid
    values become null; with schema inference, one malformed value would turn a price column into strings.
    Extra columns are strings unless ``infer_types`` is set, which adds a pass to pick the first of int, bigint,
    double and string that fits all values in each column. The read fails if a file has a different header.
    """
    lines_df = (
        read_lines(spark, path)
        .select("file_path", "line_text")
        .filter(is_not_blank("line_text"))
    )
    header = (
        first_row.line_text if (first_row := lines_df.first()) else ",".join(SPEC_TYPES)
    )
    column_names = [
        name or f"_c{i}" for i, name in enumerate(next(csv.reader([header])))
    ]
    if len({name.lower() for name in column_names}) < len(column_names):
        raise ValueError(f"the header of {path} names a column twice")
    # Use positional names until the final step, since header names may contain any character.
    field_types = {
        f"field_{i}": SPEC_TYPES.get(name) for i, name in enumerate(column_names)
    }
    parsed_df = _drop_headers(lines_df, header).select(
        F.inline(F.array(parse_csv_fields("line_text", list(field_types))))
    )
    if infer_types and (
        extra_fields := [field for field, dtype in field_types.items() if dtype is None]
    ):
        field_types |= zip(
            extra_fields,
            parsed_df.agg(
                *(narrowest_type(type_width(F.col(field))) for field in extra_fields)
            ).first(),
        )
    return parsed_df.select(
        [
            try_cast_text(F.col(field), dtype or "string")
            for field, dtype in field_types.items()
        ]
    ).toDF(*column_names)


def compute_folder_fingerprint(spark: SparkSession, path: str) -> int:
    """Hash file metadata under a path to detect added, removed or rewritten files without opening them."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return (
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )


def _drop_headers(lines_df: DataFrame, header: str) -> DataFrame:
    """Drop one header per file. Tasks can't identify a file's first line, so drop all matches and restore the extras."""
    is_header = F.replace("line_text", F.lit('"')) == header.replace('"', "")
    n_headers = F.count_if(is_header).cast("int")
    missing_header_error = F.raise_error(
        F.concat("file_path", F.lit(f" lacks the header of the other files: {header}"))
    )
    extra_headers = F.array_repeat(
        F.lit(header),
        F.when(n_headers == 0, missing_header_error).otherwise(n_headers - 1),
    )
    extra_headers_df = (
        lines_df.groupBy("file_path")
        .agg(extra_headers.alias("copies"))
        .select(F.explode("copies"))
    )
    return lines_df.filter(~is_header).select("line_text").union(extra_headers_df)


def _get_small_split_conf(spark: SparkSession) -> dict[str, str]:
    """Return config that caps the split size, so larger Parquet batches get more tasks rather than larger ones.

    By default, Spark divides the input evenly across cores, up to a limit suited to uncompressed files. Each task's
    output forms one cache block and is the smallest unit into which AQE can split a skewed vehicle ID.
    """
    return {
        "spark.sql.files.maxPartitionBytes": str(
            min(get_max_partition_bytes(spark), _PARQUET_BYTES_PER_TASK)
        )
    }


def _get_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return config that limits file listing parallelism, unless the session already sets it.

    By default, Spark runs one task per directory and file in a batch, so task overhead far outweighs the listing itself.
    """
    n_tasks = max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    return {
        _LISTING_PARALLELISM_KEY: spark.conf.get(_LISTING_PARALLELISM_KEY, None)
        or str(n_tasks)
    }


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    metadata_columns = (
        "_metadata.file_path",
        "_metadata.file_modification_time",
        "_metadata.file_block_start",
    )
    return text_df.select("value", *metadata_columns).toDF(
        "line_text", "file_path", "arrived_at", "split_start"
    )
