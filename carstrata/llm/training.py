"""Shared training utilities: size-limited balanced sampling and the optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstrata.operators.joins import skewed_join
from carstrata.storage.scratch import materialize

Weights = dict[str, np.ndarray]
_SAMPLING_HASH_RANGE = 2**40


def balanced_sample(df: DataFrame, sampling_key: Column, max_rows: int) -> DataFrame:
    """Return a stratified sample of up to ``max_rows`` rows, roughly balanced by ``label``; rare labels keep all rows.

    Rows are selected by a hash of ``sampling_key``, so the sample is independent of row order and partitioning.
    Adds the hash as ``draw`` and the label's sampling rate as ``rate``.
    """
    counts = materialize(df.groupBy("label").count())
    rate = F.least(
        max_rows / max(counts.count(), 1) / F.col("count"), F.lit(1.0)
    ).alias("rate")
    scaled_hash = (
        F.pmod("draw", F.lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
        / F.col("rate")
    )
    candidates = skewed_join(
        df.withColumn("draw", F.xxhash64(sampling_key)),
        counts.select("label", rate),
        ["label"],
    )
    return (
        candidates.filter(scaled_hash < 1).orderBy(scaled_hash, "label").limit(max_rows)
    )


def minimise(
    weights: Weights,
    grad_fn: Callable[[Weights], Weights],
    n_steps: int,
    learning_rate: float,
) -> Weights:
    """Run Adam (Kingma and Ba, 2015) with the gradient norm clipped to 1 and cosine learning rate decay to zero."""
    weights = {name: values.astype(np.float32) for name, values in weights.items()}
    moment1, moment2 = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        gradients = grad_fn(weights)
        clip_divisor = max(
            1.0,
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
            ** 0.5,
        )
        lr = learning_rate * (1 + np.cos(np.pi * (step - 1) / n_steps)) / 2
        for name, gradient in gradients.items():
            moment1[name] += 0.1 * (gradient / clip_divisor - moment1[name])
            moment2[name] += 0.01 * (np.square(gradient / clip_divisor) - moment2[name])
            weights[name] -= (
                lr
                * moment1[name]
                / (1 - 0.9**step)
                / (np.sqrt(moment2[name] / (1 - 0.99**step)) + 1e-8)
            )
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
