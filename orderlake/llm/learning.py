"""NumPy utilities for training small models on datasets of bounded size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def minimize_adam(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Run Adam with one step size per parameter array, so rare features get smaller updates than frequent ones."""
    params = list(initial_params)
    m = [0.0] * len(initial_params)
    v = [0.0] * len(initial_params)
    for step in range(1, steps + 1):
        for i, gradient in enumerate(gradient_fn(*params)):
            m[i] = 0.9 * m[i] + 0.1 * gradient
            v[i] = 0.99 * v[i] + 0.01 * np.square(gradient).sum() / max(
                gradient.size, 1
            )
            gradient_rms = np.sqrt(v[i] / (1 - 0.99**step)) + 1e-12
            params[i] = params[i] - rate * m[i] / (1 - 0.9**step) / gradient_rms
    return params


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Each child is another split or a boolean leaf."""

    feature: str
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


def fit_tree(
    features: dict[str, np.ndarray], labels: np.ndarray, max_depth: int, min_leaf: int
) -> Split | bool:
    """Fit a decision tree by minimising Gini impurity at each split. Ties are broken by feature order."""
    best_split = None
    for name, values in (
        features.items() if max_depth and 0 < labels.sum() < len(labels) else ()
    ):
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        sizes = np.arange(1, len(values))
        candidates = np.flatnonzero(
            (sorted_values[:-1] < sorted_values[1:])
            & (sizes >= min_leaf)
            & (sizes[::-1] >= min_leaf)
        )
        if len(candidates):
            n_left = sizes[candidates]
            pos_left = np.cumsum(labels[order])[candidates]
            n_right = len(values) - n_left
            pos_right = labels.sum() - pos_left
            impurity = (
                pos_left * (n_left - pos_left) / n_left
                + pos_right * (n_right - pos_right) / n_right
            )
            split_index = candidates[impurity.argmin()]
            if best_split is None or impurity.min() < best_split[0]:
                best_split = (
                    impurity.min(),
                    name,
                    float(sorted_values[split_index : split_index + 2].mean()),
                )
    if best_split is None:
        return bool(2 * labels.sum() >= len(labels))
    _, name, threshold = best_split
    below, above = (
        fit_tree(
            {key: values[mask] for key, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf,
        )
        for mask in (features[name] <= threshold, features[name] > threshold)
    )
    return below if below == above else Split(name, threshold, below, above)


def predict_tree(tree: Split | bool, features: dict[str, np.ndarray]) -> np.ndarray:
    """Return the tree's prediction for each row."""
    if isinstance(tree, bool):
        return np.full(len(next(iter(features.values()))), tree)
    below = predict_tree(tree.below, features)
    above = predict_tree(tree.above, features)
    return np.where(features[tree.feature] <= tree.threshold, below, above)
