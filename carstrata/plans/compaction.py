"""Compact the small files left by frequent appends into large files, partitioned by arrival month."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.dates import utc_month
from carstrata.session import with_isolated_session
from carstrata.storage.location import Location
from carstrata.storage.tables import SnapshotTable

TARGET_FILE_BYTES = 256 * 2**20
# Rewrite the output if a month's average file size is below the target by more than this factor.
_SHORTFALL_FACTOR = 4
# Shuffle consecutive rows in chunks of this size to keep similar rows together while still splitting huge files.
_ROWS_PER_RUN = 10_000


def get_monthly_table(folder: Location) -> SnapshotTable:
    """Return a table partitioned by UTC arrival month, so readers can prune the months they don't need."""
    return SnapshotTable(folder, partition_by=["arrival_month"])


def compact(
    source_df: DataFrame,
    target: Location,
    arrival_col: str = "arrived_at",
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Overwrite the monthly table at ``target`` with the rows of the Parquet scan ``source_df``.

    Each month is split into files of about ``file_bytes``, with one task per file. The source is never
    modified and the target is committed atomically, so an interruption leaves both intact.
    """
    df = source_df.withColumn("arrival_month", utc_month(arrival_col))
    n_files = {
        month: max(1, int(size // file_bytes))
        for month, size in _estimate_bytes_per_month(df).items()
    }
    while True:
        # The recommended settings stream rows straight to their file. By default, each task would sort them by month.
        folder = (
            get_monthly_table(target)
            .replace(with_isolated_session(_repartition_by_output_file(df, n_files)))
            .folder
        )
        # Small files are mostly overhead, which can inflate the estimate. Correct it using the actual output sizes.
        written_bytes = {
            month: (folder / f"arrival_month={month}").size()
            for month, n in n_files.items()
            if n > 1
        }
        undersized = [
            month
            for month, size in written_bytes.items()
            if size / n_files[month] < file_bytes / _SHORTFALL_FACTOR
        ]
        if not undersized:
            return
        n_files |= {
            month: max(1, written_bytes[month] // file_bytes) for month in undersized
        }


def summarize_months(compacted_df: DataFrame) -> DataFrame:
    """Return each month's arrival time range and its counts of rows, source files, vehicles and data files."""
    return (
        compacted_df.withColumn("data_file", F.col("_metadata.file_name"))
        .groupBy("arrival_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_path").alias("n_source_files"),
            F.count_distinct("id").alias("n_vehicles"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.count_distinct("data_file").alias("n_data_files"),
        )
    )


def _estimate_bytes_per_month(df: DataFrame) -> dict[date, float]:
    """Estimate each month's size by splitting the total source bytes in proportion to row count."""
    size_once_per_file = F.when(
        F.col("_metadata.row_index") == 0, F.col("_metadata.file_size")
    ).otherwise(0)
    sized_df = df.withColumn("n_bytes", size_once_per_file)
    month_stats = (
        sized_df.groupBy("arrival_month").agg(F.count("*"), F.sum("n_bytes")).collect()
    )
    total_rows = sum(row[1] for row in month_stats)
    total_bytes = sum(row[2] for row in month_stats)
    return {
        month: total_bytes * n_rows / total_rows for month, n_rows, _ in month_stats
    }


def _repartition_by_output_file(
    df: DataFrame, n_files: Mapping[date, int]
) -> DataFrame:
    chunk_hash = F.xxhash64(
        "_metadata.file_path", F.floor(F.col("_metadata.row_index") / _ROWS_PER_RUN)
    )
    task_ids, n_tasks = [], 0
    for month, n in n_files.items():
        task_ids.append(
            F.when(
                F.col("arrival_month") == month,
                n_tasks + F.pmod(chunk_hash, n) if n > 1 else n_tasks,
            )
        )
        n_tasks += n
    assigned_df = df.withColumn("@task", F.coalesce(*task_ids, F.lit(0)).cast("int"))
    return assigned_df.repartitionById(max(1, n_tasks), "@task").drop("@task")
