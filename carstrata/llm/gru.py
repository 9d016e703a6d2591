"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labeling.

Inputs have shape ``(position, sequence)``, so each time step processes a whole batch of sequences.
Each direction has ``embed`` (gate, byte, unit) and ``recur`` (gate, unit, unit) weights for the reset gate,
update gate and candidate state, plus output weights ``out`` (class, unit). There is one ``bias`` per class.
"""

import numpy as np

from carstrata.llm.training import Weights

# Padding token for short sequences. It saturates the update gate, leaving the hidden state unchanged.
PAD = 256
_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


def initial_weights(n_units: int, n_classes: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights, with update gate biases ranging from short-term to long-term memory."""
    embed = rng.normal(0, 0.1, (2, 3, PAD + 1, n_units))
    embed[:, _UPDATE] += np.linspace(-0.5, 1.5, n_units)
    embed[:, _UPDATE, PAD] = 1e4
    return {
        "embed": embed,
        "recur": rng.normal(0, 0.5 / n_units**0.5, (2, 3, n_units, n_units)),
        "out": rng.normal(0, 1 / n_units**0.5, (2, n_classes, n_units)),
        "bias": np.zeros(n_classes),
    }


def predict_position_probabilities(weights: Weights, tokens: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape ``(class, position, sequence)``. Padded positions are zero."""
    states = [
        _forward_pass(weights, direction, tokens[order])[1:][order]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    return _compute_probabilities(weights, states, tokens)


def gradients(weights: Weights, tokens: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean per-position cross-entropy loss, given one class label per sequence."""
    caches = ([], [])
    outputs = [
        _forward_pass(weights, direction, tokens[order], caches[direction])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = [
        output[1:][order] for output, order in zip(outputs, _DIRECTIONS, strict=True)
    ]
    grad_logits = _compute_probabilities(weights, states, tokens)
    grad_logits[labels, :, np.arange(len(labels))] -= (tokens != PAD).T
    grad_logits /= max(1, np.count_nonzero(tokens != PAD))
    direction_grads = [
        _backprop_through_time(
            weights,
            direction,
            tokens[order],
            outputs[direction],
            caches[direction],
            grad_logits[:, order],
        )
        for direction, order in enumerate(_DIRECTIONS)
    ]
    return {
        "embed": np.stack([grad_embed for grad_embed, _ in direction_grads]),
        "recur": np.stack([grad_recur for _, grad_recur in direction_grads]),
        "out": np.stack([np.tensordot(grad_logits, state) for state in states]),
        "bias": grad_logits.sum(axis=(1, 2)),
    }


def _forward_pass(
    weights: Weights, direction: int, tokens: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return one direction's hidden states, including the initial state. ``cache`` collects per-step activations."""
    embed = weights["embed"][direction]
    recur = weights["recur"][direction]
    states = np.empty((len(tokens) + 1, tokens.shape[1], embed.shape[-1]), embed.dtype)
    states[0] = 0
    for step_tokens, state, next_state in zip(tokens, states, states[1:]):
        gates = embed.take(step_tokens, axis=1)
        hidden_proj = state @ recur
        sigmoid_gates, (reset, update, candidate) = gates[:_CANDIDATE], gates
        # (1 + tanh(x)) / 2 equals sigmoid(2x). These operations are in place because they run for every byte.
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += np.multiply(reset, hidden_proj[_CANDIDATE], out=next_state)
        np.tanh(candidate, out=candidate)
        np.subtract(state, candidate, out=next_state)
        next_state *= update
        next_state += candidate
        if cache is not None:
            cache.append((*gates, hidden_proj[_CANDIDATE]))
    return states


def _compute_probabilities(
    weights: Weights, states: list[np.ndarray], tokens: np.ndarray
) -> np.ndarray:
    forward, backward = (
        out @ state.transpose(0, 2, 1)
        for out, state in zip(weights["out"], states, strict=True)
    )
    logits = forward + backward + weights["bias"][:, None]
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= (tokens != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs.transpose(1, 0, 2)


def _backprop_through_time(
    weights: Weights,
    direction: int,
    tokens: np.ndarray,
    states: np.ndarray,
    cache: list,
    grad_logits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate the logit gradients through one direction and return its ``embed`` and ``recur`` gradients."""
    grad_outputs = np.tensordot(grad_logits, weights["out"][direction], (0, 0))
    recur_transposed = np.ascontiguousarray(
        weights["recur"][direction].transpose(0, 2, 1)
    )
    grad_gates, grad_hidden_proj = np.empty(
        (2, 3, *grad_outputs.shape), grad_outputs.dtype
    )
    grad_state = np.zeros_like(states[0])
    for step in reversed(range(len(tokens))):
        reset, update, candidate, hidden_proj = cache[step]
        grad_state += grad_outputs[step]
        grad_candidate = grad_state * (1 - update)
        grad_gates[_CANDIDATE, step] = grad_candidate * (1 - candidate * candidate)
        grad_hidden_proj[_CANDIDATE, step] = grad_gates[_CANDIDATE, step] * reset
        grad_hidden_proj[_RESET, step] = (
            grad_hidden_proj[_CANDIDATE, step] * hidden_proj * 2 * (1 - reset)
        )
        grad_hidden_proj[_UPDATE, step] = (
            grad_candidate * (states[step] - candidate) * 2 * update
        )
        grad_state = grad_state * update + (
            grad_hidden_proj[:, step] @ recur_transposed
        ).sum(axis=0)
    grad_gates[:_CANDIDATE] = grad_hidden_proj[:_CANDIDATE]

    n_units = states.shape[-1]
    flat_indices = (tokens.reshape(-1, 1) * n_units + np.arange(n_units)).ravel()
    grad_embed = np.stack(
        [
            np.bincount(flat_indices, grad.ravel(), (PAD + 1) * n_units)
            for grad in grad_gates
        ]
    )
    grad_recur = states[:-1].reshape(-1, n_units).T @ grad_hidden_proj.reshape(
        3, -1, n_units
    )
    return grad_embed.reshape(3, PAD + 1, n_units), grad_recur
