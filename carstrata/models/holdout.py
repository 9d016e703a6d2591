"""Deterministic train/test split for the vehicle models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


def split_role(label_col: str, unlabelled_role: str) -> Column:
    """Return 'train' or 'test' for labelled vehicles, or ``unlabelled_role`` where ``label_col`` is null.

    Ids divisible by five are held out, so the split is reproducible and models are evaluated on unseen data.
    """
    return (
        F.when(F.isnull(label_col), unlabelled_role)
        .when(F.col("id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )


def is_train() -> Column:
    """Return whether a vehicle's ``split_role`` places it in the training set."""
    return F.col("split_role") == "train"
