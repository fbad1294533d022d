"""A linear-chain conditional random field with two labels and named binary features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from fieldlake.llm.batches import lengths_to_offsets

Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: ``weights`` score the true label; ``transitions[a][b]`` scores a -> b."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Viterbi-decode the most likely labels. Unknown features score 0; ties resolve to false."""
        (false_false, false_true), (true_false, true_true) = self.transitions
        backpointers = []
        false_score = 0.0
        true_score = 0.0
        for i, features in enumerate(chain):
            to_false = (
                (false_score + false_false, true_score + true_false)
                if i
                else (0.0, 0.0)
            )
            to_true = (
                (false_score + false_true, true_score + true_true) if i else (0.0, 0.0)
            )
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + sum(
                map(self.weights.get, features, repeat(0.0))
            )
        labels, label = [], true_score > false_score
        for previous_labels in reversed(backpointers):
            labels.append(label)
            label = previous_labels[label]
        return labels[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of the true label and the expected transition counts.

    Runs forward-backward on all chains at once. ``scores`` concatenates the items of all chains,
    and ``steps`` holds the indices of every chain's second item, then third item, and so on.
    """
    emissions = np.column_stack((np.zeros_like(scores), scores))
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for idx in steps:
        forward[idx] += np.logaddexp.reduce(
            forward[idx - 1, :, None] + transitions, axis=1
        )
    expected = np.zeros((2, 2))
    for idx in reversed(steps):
        suffix_scores = transitions + (emissions[idx] + backward[idx])[:, None, :]
        backward[idx - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
        pairwise = forward[idx - 1, :, None] + suffix_scores
        pairwise = np.exp(pairwise - pairwise.max(axis=(1, 2), keepdims=True))
        expected += (pairwise / pairwise.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    logits = forward + backward
    return np.exp(logits[:, 1] - np.logaddexp(logits[:, 0], logits[:, 1])), expected


def fit(
    examples: Sequence[tuple[Chain, Sequence[bool]]],
    l2_penalty: float = 0.5,
    iterations: int = 100,
) -> ChainModel:
    """Maximize the L2-regularized conditional likelihood of labeled chains using Adam."""
    items = [sorted(features) for chain, _ in examples for features in chain]
    labels = np.array([label for _, labels in examples for label in labels], np.int64)
    if len(set(labels)) < 2:
        raise ValueError("Training needs items of both labels")
    feature_names = sorted({name for features in items for name in features})
    name_to_id = {name: i for i, name in enumerate(feature_names)}
    feature_ids = np.array(
        [name_to_id[name] for features in items for name in features]
    )
    item_ids = np.repeat(np.arange(len(items)), [len(features) for features in items])

    lengths = np.array([len(chain) for chain, _ in examples])
    starts = lengths_to_offsets(lengths)[:-1]
    steps = [starts[lengths > step] + step for step in range(1, lengths.max())]
    observed = np.zeros((2, 2))
    for idx in steps:
        np.add.at(observed, (labels[idx - 1], labels[idx]), 1)

    parameters, first_moment, second_moment = np.zeros((3, len(feature_names) + 4))
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    for iteration in range(1, iterations + 1):
        scores = np.bincount(item_ids, weights[feature_ids], len(items))
        marginals, expected = compute_marginals(scores, transitions, steps)
        gradient = np.append(
            np.bincount(feature_ids, (labels - marginals)[item_ids]),
            observed - expected,
        )
        gradient -= l2_penalty * parameters
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters += (
            0.3
            * (1 - iteration / (iterations + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    # Quantize to multiples of 2^-16, which sum exactly, so labels do not depend on feature order.
    parameters[:] = np.round(parameters * 2**16) / 2**16
    return ChainModel(dict(zip(feature_names, weights.tolist())), transitions.tolist())
