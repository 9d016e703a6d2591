"""Backfill late-arriving specifications into existing silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.classify import power_class
from carstrata.operators.enrich import attach_specs
from carstrata.operators.joins import join_settings
from carstrata.session import with_isolated_session
from carstrata.storage.silver import SilverTable


def repair_silver(silver: SilverTable, specs_df: DataFrame) -> None:
    """Join rows without specifications to a newer catalogue and recompute their power class.

    Unmatched rows default to Veloce and distort that class. Unlike a full refresh, this reads and writes only
    those rows, so previously matched rows keep their values. The replacement is atomic, so an interruption
    never loses or duplicates rows, and repeating the repair with the same catalogue is idempotent.
    """
    last_commit = silver.last_write()
    if last_commit is None:
        return
    unmatched_df = silver.read_writes(0, last_commit).filter(~F.col("has_specs"))
    unmatched_df = with_isolated_session(unmatched_df, join_settings(unmatched_df))
    enriched_df = attach_specs(
        unmatched_df.drop("has_specs", *last_commit.notes.get("further_columns", [])),
        specs_df,
    )
    updated_cols = {"classe_potenza": power_class(), "repaired": F.col("has_specs")}
    silver.replace_unmatched(enriched_df.withColumns(updated_cols), last_commit)
