"""NumPy implementation of a BiLSTM-CRF (Lample et al., 2016), including backpropagation.

As in the paper, the forget gate is one minus the input gate, which keeps the cell state within [-1, 1]
for any sequence length. Arrays have shape (time, ..., batch), so that each step operates on whole rows,
and the forward and backward directions are stacked along an axis of length two.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Model parameters. ``transitions[i, j]`` is the transition score from tag i to tag j."""

    embeddings: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


class _Step(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray
    state: np.ndarray


def initialize_weights(
    vocab_size: int,
    num_tags: int,
    embedding_dim: int,
    hidden_dim: int,
    rng: np.random.Generator,
) -> Weights:
    """Return small random weights, with the input gates biased towards retaining the cell state."""
    gates = rng.normal(
        0,
        (embedding_dim + hidden_dim) ** -0.5,
        (2, 3 * hidden_dim, embedding_dim + hidden_dim + 1),
    )
    gates[:, :hidden_dim, -1] = -0.5
    weights = (
        rng.normal(0, 0.3, (embedding_dim, vocab_size)),
        gates,
        rng.normal(0, hidden_dim**-0.5, (2, num_tags, hidden_dim)),
        np.zeros((num_tags, 1)),
        np.zeros((num_tags, num_tags)),
    )
    return Weights(*(array.astype(np.float32) for array in weights))


def _steps(weights: Weights, char_ids: np.ndarray) -> Iterator[_Step]:
    """Yield the BiLSTM activations. Step t reads position t forwards and position -1 - t backwards."""
    embedding_dim = len(weights.embeddings)
    hidden_dim = weights.output.shape[2]
    state = cell = np.zeros((2, hidden_dim, char_ids.shape[1]), weights.gates.dtype)
    embedding_table = np.ascontiguousarray(weights.embeddings.T)
    for step_char_ids in np.stack([char_ids, char_ids[::-1]], axis=1):
        inputs = np.empty(
            (2, embedding_dim + hidden_dim + 1, char_ids.shape[1]), state.dtype
        )
        inputs[:, :embedding_dim] = embedding_table.take(
            step_char_ids, axis=0
        ).transpose(0, 2, 1)
        inputs[:, embedding_dim:-1], inputs[:, -1] = state, 1
        gates = weights.gates @ inputs
        np.tanh(gates, out=gates)
        # The sigmoid is a rescaled tanh, so a single tanh call covers all three gates.
        gates[:, : 2 * hidden_dim] += 1
        gates[:, : 2 * hidden_dim] *= 0.5
        prev_cell = cell
        cell = gates[:, 2 * hidden_dim :] - cell
        cell *= gates[:, :hidden_dim]
        cell += prev_cell
        cell_tanh = np.tanh(cell)
        state = gates[:, hidden_dim : 2 * hidden_dim] * cell_tanh
        yield _Step(inputs, gates, prev_cell, cell_tanh, state)


def _compute_emission_scores(
    weights: Weights, steps: Iterator[_Step], shape: tuple[int, int]
) -> np.ndarray:
    scores = np.empty((shape[0], len(weights.bias), shape[1]), weights.bias.dtype)
    scores[:] = weights.bias
    for t, step in enumerate(steps):
        forward_scores, backward_scores = weights.output @ step.state
        scores[t] += forward_scores
        scores[-1 - t] += backward_scores
    return scores


def compute_tag_scores(weights: Weights, char_ids: np.ndarray) -> np.ndarray:
    """Return emission scores of shape (time, tag, batch) for ``char_ids`` of shape (time, batch)."""
    return _compute_emission_scores(weights, _steps(weights, char_ids), char_ids.shape)


def decode_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi-decoded tags of each sequence, with shape (time, batch)."""
    needs_decoding = _needs_viterbi(scores, transitions)
    tags = np.zeros((len(scores), len(needs_decoding)), np.uint8)
    if needs_decoding.any():
        tags[:, needs_decoding] = _viterbi(
            scores.compress(needs_decoding, axis=2), transitions
        )
    return tags


def _needs_viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the sequences to decode. For the rest, the best path is provably all zeros.

    A better path must contain a run of non-zero tags that outscores zeros. ``gain_bound`` is an upper
    bound on that gain for runs ending in each tag, assuming the cheapest transition for each tag change.
    """
    gain = transitions - transitions[0, 0]
    entry_gain = gain[0, 1:, None]
    exit_gain = gain[1:, :1]
    self_loop_gain = gain.diagonal()[1:, None]
    switch_gain = np.where(np.eye(len(gain), dtype=bool), -np.inf, gain)[1:, 1:].max(
        axis=0
    )[:, None]
    gain_bound = scores[0, 1:] - scores[0, 0]
    max_gain_bound = gain_bound.copy()
    for step_scores in scores[1:]:
        switch_bound = np.maximum(gain_bound.max(axis=0) + switch_gain, entry_gain)
        gain_bound += self_loop_gain
        np.maximum(gain_bound, switch_bound, out=gain_bound)
        gain_bound += step_scores[1:]
        gain_bound -= step_scores[0]
        np.maximum(max_gain_bound, gain_bound, out=max_gain_bound)
    return np.maximum(max_gain_bound + exit_gain, gain_bound).max(axis=0) >= 0


def _viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    best_scores = scores.copy()
    for t in range(1, len(best_scores)):
        best_scores[t] += (best_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(best_scores), best_scores.shape[2]), np.intp)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for t in range(len(best_scores) - 2, -1, -1):
        tags[t] = (best_scores[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
    return tags


def compute_loss_and_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood of ``tags`` (time, batch) and its gradients."""
    steps = list(_steps(weights, char_ids))
    loss, d_scores, d_transitions = _compute_crf_loss_and_gradients(
        _compute_emission_scores(weights, steps, char_ids.shape), weights, tags
    )
    embedding_dim = len(weights.embeddings)
    hidden_dim = weights.output.shape[2]
    inputs, gates, prev_cell, cell_tanh, states = (
        np.stack(values) for values in zip(*steps)
    )
    input_gate, output_gate, candidate = np.split(gates, 3, axis=2)

    d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_states = weights.output.mT @ d_direction_scores
    cell_deriv = output_gate * (1 - cell_tanh**2)
    forget_gate = 1 - input_gate
    input_gate_deriv = 2 * input_gate * forget_gate * (candidate - prev_cell)
    output_gate_deriv = 2 * output_gate * (1 - output_gate) * cell_tanh
    candidate_deriv = input_gate * (1 - candidate**2)
    d_gates = np.concatenate(
        [input_gate_deriv, output_gate_deriv, candidate_deriv], axis=2
    )
    d_inputs = np.empty_like(inputs)
    d_cell = 0
    d_recurrent = 0
    for t in reversed(range(len(steps))):
        d_state = d_states[t] + d_recurrent
        d_cell = d_cell + d_state * cell_deriv[t]
        d_gates[t] *= np.concatenate([d_cell, d_state, d_cell], axis=1)
        d_inputs[t] = weights.gates.mT @ d_gates[t]
        d_cell = d_cell * forget_gate[t]
        d_recurrent = d_inputs[t, :, embedding_dim : embedding_dim + hidden_dim]

    d_embedded = d_inputs[:, 0, :embedding_dim] + d_inputs[::-1, 1, :embedding_dim]
    d_embeddings = [
        np.bincount(
            char_ids.ravel(), d_embedded[:, dim].ravel(), weights.embeddings.shape[1]
        )
        for dim in range(embedding_dim)
    ]
    return loss, Weights(
        np.array(d_embeddings, weights.embeddings.dtype),
        (d_gates @ inputs.mT).sum(axis=0),
        (d_direction_scores @ states.mT).sum(axis=0),
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def _compute_crf_loss_and_gradients(
    scores: np.ndarray, weights: Weights, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its emission and transition gradients (expected minus true counts)."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp((scores - max_scores).astype(float))
    exp_transitions = np.exp(weights.transitions.astype(float))
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    normalizers = np.empty(max_scores.shape)
    for t in range(len(exp_scores)):
        unnormalized_alpha = exp_scores[t] * (
            exp_transitions.T @ alpha[t - 1] if t else 1
        )
        normalizers[t] = unnormalized_alpha.sum(axis=0)
        alpha[t] = unnormalized_alpha / normalizers[t]
    exp_scores /= normalizers
    for t in range(len(exp_scores) - 1, 0, -1):
        beta[t - 1] = exp_transitions @ (exp_scores[t] * beta[t])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        float
    )
    true_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        alpha[:-1] @ (exp_scores * beta)[1:].mT
    ).sum(axis=0)
    true_score = (scores * one_hot_tags).sum() + (
        weights.transitions * true_transitions
    ).sum()
    return (
        float(np.log(normalizers).sum() + max_scores.sum() - true_score),
        (alpha * beta - one_hot_tags).astype(scores.dtype),
        (expected_transitions - true_transitions).astype(scores.dtype),
    )
