"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a document, and its instances are passage feature vectors. Each instance is encoded as h = tanh(xE + e),
with attention logit w @ (tanh(hV) * sigmoid(hU)). Encodings are pooled using the softmax of the logits within each
bag, and a logistic output layer scores the result. Only bags have labels. Bags are stored contiguously, delimited
by ``offsets``.
"""

import numpy as np

from carstrata.llm.training import Weights, sigmoid


def init_weights(n_features: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights so that attention starts out roughly uniform across passages."""
    shapes = {
        "value": (n_units, n_units),
        "gate": (n_units, n_units),
        "attend": n_units,
        "out": n_units,
    }
    return {
        name: rng.normal(0, 0.5 / n_units**0.5, shape) for name, shape in shapes.items()
    } | {
        "encode": rng.normal(0, 0.5 / n_features**0.5, (n_features, n_units)),
        "encode_bias": np.zeros(n_units),
        "out_bias": np.zeros(1),
    }


def encode(weights: Weights, instances: np.ndarray) -> np.ndarray:
    """Encode each instance as a hidden vector."""
    return np.tanh(instances @ weights["encode"] + weights["encode_bias"])


def score_bags(
    weights: Weights, encodings: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bag's probability of label 1 and each instance's attention weight within its bag."""
    _, _, attention, pooled = _attention_pool(weights, encodings, offsets)
    return (
        sigmoid((pooled @ weights["out"] + weights["out_bias"]).astype(np.float64)),
        attention,
    )


def compute_gradients(
    weights: Weights,
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> Weights:
    """Compute the gradients of the cross-entropy loss, summed over bags and weighted by ``sample_weights``."""
    bag_sizes = np.diff(offsets)
    encodings = encode(weights, instances)
    values, gates, attention, pooled = _attention_pool(weights, encodings, offsets)
    errors = (
        sigmoid(pooled @ weights["out"] + weights["out_bias"]) - labels
    ) * sample_weights
    instance_errors = np.repeat(errors, bag_sizes) * attention
    grad_logits = instance_errors * (
        (encodings - np.repeat(pooled, bag_sizes, axis=0)) @ weights["out"]
    )
    grad_product = np.outer(grad_logits, weights["attend"])
    grad_values = grad_product * gates * (1 - values**2)
    grad_gates = grad_product * values * gates * (1 - gates)
    grad_encodings = (
        np.outer(instance_errors, weights["out"])
        + grad_values @ weights["value"].T
        + grad_gates @ weights["gate"].T
    )
    grad_preactivations = grad_encodings * (1 - encodings**2)
    return {
        "encode": instances.T @ grad_preactivations,
        "encode_bias": grad_preactivations.sum(axis=0),
        "value": encodings.T @ grad_values,
        "gate": encodings.T @ grad_gates,
        "attend": grad_logits @ (values * gates),
        "out": errors @ pooled,
        "out_bias": errors.sum(keepdims=True),
    }


def _attention_pool(
    weights: Weights, encodings: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    bag_starts = offsets[:-1]
    bag_sizes = np.diff(offsets)
    values = np.tanh(encodings @ weights["value"])
    gates = sigmoid(encodings @ weights["gate"])
    logits = (values * gates) @ weights["attend"]
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, bag_starts), bag_sizes)
    )
    attention = exp_logits / np.repeat(
        np.add.reduceat(exp_logits, bag_starts), bag_sizes
    )
    return (
        values,
        gates,
        attention,
        np.add.reduceat(attention[:, None] * encodings, bag_starts),
    )
