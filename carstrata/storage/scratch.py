"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from carstrata.storage.location import Location


def new_scratch_folder(spark: SparkSession) -> Location:
    """A new folder under the shared one that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carstrata-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / f"carstrata_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
