"""Model families: connected components of vehicle ids linked by shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sums
from carstrata.functions.text import normalize_name, is_not_blank
from carstrata.operators.components import find_component_roots
from carstrata.operators.joins import build_lookup_table
from carstrata.schemas import VEHICLE_KEY
from carstrata.storage.scratch import materialize


def assign_families(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Return each id with its ``family_id`` (the family's smallest id) and the family's id and name counts.

    A name is a make and model, ignoring case and surrounding spaces. A renamed vehicle has two names and
    links the ids of both. To keep the graph small, ids are never joined pairwise: each name is represented
    by its smallest id (its *anchor*), and only renamed vehicles add edges between anchors.
    """
    names_with_anchors = materialize(
        _get_names_with_anchors(
            records.select(*VEHICLE_KEY).union(specs.select(*VEHICLE_KEY))
        )
    )
    vehicles = build_lookup_table(
        names_with_anchors,
        ["id"],
        F.coalesce(F.min("anchor"), F.min("id")).alias("node"),
        # Count each name only once, on its anchor row.
        F.count_if(F.col("anchor") == F.col("id")).alias("n_names"),
    )
    roots = find_component_roots(
        names_with_anchors.join(vehicles, "id").select("anchor", "node").toDF("a", "b")
    )
    members = vehicles.join(roots, "node", "left").withColumn(
        "family_id", F.coalesce("root", "node")
    )
    family_sizes = build_lookup_table(
        members, ["family_id"], F.count("*").alias("n_ids"), *sums("n_names")
    )
    return (
        members.drop("n_names")
        .join(family_sizes, "family_id")
        .select("id", "family_id", "n_ids", "n_names")
    )


def _get_names_with_anchors(keys: DataFrame) -> DataFrame:
    """Return distinct (``id``, ``name``) pairs with each name's ``anchor``. Unnamed rows get a null name and anchor."""
    name = F.when(
        is_not_blank("marca") & is_not_blank("modello"),
        F.array(normalize_name("marca"), normalize_name("modello")),
    )
    names = keys.filter(F.isnotnull("id")).distinct().select("id", name.alias("name"))
    anchor = F.min(F.when(F.isnotnull("name"), F.col("id"))).alias("anchor")
    anchors = build_lookup_table(names, ["name"], anchor).withColumnRenamed(
        "name", "anchored_name"
    )
    # Spark infers no not-null filters for a null-safe join, so both sides share one scan of the feed.
    return (
        names.join(anchors, F.col("name").eqNullSafe(F.col("anchored_name")))
        .drop("anchored_name")
        .distinct()
    )
