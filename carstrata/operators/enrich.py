"""Enrich feed records with their specifications and classify them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.classify import fuel_type, power_class, is_zero_emission
from carstrata.operators.joins import (
    exceeds_skew_detection_limit,
    should_prefilter,
    left_join,
    prefilter_by_batch_ids,
    has_high_fanout,
    skewed_left_join,
)
from carstrata.schemas import (
    DERIVED_TYPES,
    SILVER_PARTITION_COLUMNS,
    MATCH_TYPES,
    SPEC_MEASURES,
    SPEC_TYPES,
    VEHICLE_KEY,
)
from carstrata.session import can_broadcast


def attach_specs(
    records: DataFrame,
    specs: DataFrame,
    key: Sequence[str] = VEHICLE_KEY,
    salted: bool = True,
) -> DataFrame:
    """Left join records to their specifications. Unmatched records get nulls and ``has_specs`` set to false.

    Join keys are compared exactly and nulls never match. Power, top speed and price may come from either side:
    the catalogue takes precedence, falling back to the record's value. Any other shared column raises an error.
    Unless the catalogue can be broadcast, the records are read several times, so persist them if that is expensive.
    If ``salted`` is false, hot key sampling is skipped and skew is left to adaptive query execution (AQE).
    """
    check_spec_columns(specs.drop(*key).columns, records.columns)
    feed_aliases = {
        name: f"@{name}"
        for name in SPEC_MEASURES
        if name in records.columns and name in specs.columns
    }
    candidate_specs = (
        specs if can_broadcast(specs) else prefilter_by_batch_ids(specs, records)
    )
    join_fn = skewed_left_join if salted else left_join
    joined = join_fn(
        records.withColumnsRenamed(feed_aliases), candidate_specs, key, "has_specs"
    )
    return joined.withColumns(
        {name: F.coalesce(name, alias) for name, alias in feed_aliases.items()}
    ).drop(*feed_aliases.values())


def attach_specs_to_batch(batch: DataFrame, specs: DataFrame) -> DataFrame:
    """Apply ``attach_specs``, reading the batch's source only once. If the batch gets cached, the caller must unpersist it.

    A large batch is normally joined directly, and AQE splits any skewed vehicle key. The batch is cached only
    to prefilter a much larger catalogue, or to salt the join when AQE skew handling isn't enough: when the
    catalogue has many duplicates of a key, or the join has thousands of partitions.
    """
    if can_broadcast(specs):
        return attach_specs(batch, specs)
    if (
        should_prefilter(specs, batch)
        or exceeds_skew_detection_limit(batch.sparkSession)
        or has_high_fanout(specs, VEHICLE_KEY)
    ):
        return attach_specs(batch.persist(), specs)
    return attach_specs(batch, specs, salted=False)


def check_spec_columns(
    spec_columns: Sequence[str], feed_columns: Sequence[str]
) -> None:
    """Raise ``ValueError`` if an extra catalogue column collides with a feed column or one added by the silver layer."""
    reserved = {*feed_columns, *DERIVED_TYPES, *MATCH_TYPES, *SILVER_PARTITION_COLUMNS}
    if collisions := [
        name
        for name in spec_columns
        if name.lower() in reserved and name not in SPEC_TYPES
    ]:
        raise ValueError(
            f"the catalogue's columns {', '.join(collisions)} clash with those of the feed or of silver"
        )


def classify_records(df: DataFrame) -> DataFrame:
    """Add the fuel type, zero-emission flag, power class and ingestion timestamp to enriched records."""
    return df.select(
        "*",
        fuel_type(),
        is_zero_emission(),
        power_class(),
        F.current_timestamp().alias("ingested_at"),
    )


def deduplicate_specs(specs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate the catalogue by key, keeping the maximum of each measure. Rows with a null key column are dropped."""
    return (
        specs.dropna(subset=list(key))
        .groupBy(*key)
        .agg(*(F.max(name).alias(name) for name in SPEC_MEASURES))
    )
