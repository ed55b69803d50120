"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

See Brown et al. (1992) for the model, and Martin, Liermann and Ney (1998) for the algorithm.
"""

from __future__ import annotations

import numpy as np

BOUNDARY = 0
# Gains below this threshold, per occurrence of a unit, are treated as rounding error.
MIN_GAIN = 1e-9


def fit_exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Return the class of each unit, where ``bigrams[i, j]`` counts how often unit j follows unit i.

    Unit ``BOUNDARY`` separates consecutive texts and is the only member of class ``BOUNDARY``.
    The other units are initially assigned round-robin by descending frequency. Each is then moved in
    turn to the class with the largest likelihood gain, until convergence or ``max_sweeps``.
    """
    counts = bigrams.sum(axis=1)
    by_frequency = 1 + np.argsort(-counts[1:], kind="stable")
    classes = np.full(len(counts), BOUNDARY)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (n_classes - 1)
    return run_exchange_sweeps(bigrams, classes, by_frequency, n_classes, max_sweeps)


def run_exchange_sweeps(
    bigrams: np.ndarray,
    classes: np.ndarray,
    movable_units: np.ndarray,
    n_classes: int,
    max_sweeps: int,
) -> np.ndarray:
    """Run exchange sweeps over ``movable_units``, starting from ``classes``, and return the new assignments."""
    counts, classes = bigrams.sum(axis=1), classes.copy()
    pair_counts = class_bigrams(bigrams, classes, n_classes)
    class_counts = pair_counts.sum(axis=1)

    def reassign_unit(unit: int) -> bool:
        source = classes[unit]
        self_loops = bigrams[unit, unit]
        successors = np.bincount(classes, bigrams[unit], n_classes)
        predecessors = np.bincount(classes, bigrams[:, unit], n_classes)
        successors[source] -= self_loops
        predecessors[source] -= self_loops

        def update_counts(target: int, sign: int) -> None:
            pair_counts[target] += sign * successors
            pair_counts[:, target] += sign * predecessors
            pair_counts[target, target] += sign * self_loops
            class_counts[target] += sign * counts[unit]

        update_counts(source, -1)
        gains = _pair_gains(pair_counts, successors, predecessors, self_loops)
        gains -= 2 * (_n_log_n(class_counts + counts[unit]) - _n_log_n(class_counts))
        gains[BOUNDARY] = -np.inf
        if gains.max() > gains[source] + MIN_GAIN * counts[unit]:
            classes[unit] = gains.argmax()
        update_counts(classes[unit], 1)
        return classes[unit] != source

    for _ in range(max_sweeps):
        if not sum(reassign_unit(unit) for unit in movable_units if counts[unit]):
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return _n_log_n(pair_counts).sum() - 2 * _n_log_n(pair_counts.sum(axis=1)).sum()


def move_gains(
    pair_counts: np.ndarray,
    sources: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the log likelihood gain of moving each given unit to each class, with all other units fixed.

    ``sources`` holds each unit's current class. ``successors`` and ``predecessors`` are per-class counts
    that include the unit's ``self_loops``.
    """

    def delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
        return _n_log_n(counts + increments) - _n_log_n(counts)

    sources = sources[:, None]
    self_loops = self_loops[:, None]
    counts = successors.sum(axis=1, keepdims=True)
    is_source = sources == np.arange(len(pair_counts))
    class_counts = pair_counts.sum(axis=1)
    diagonal = pair_counts.diagonal()
    successors = successors - is_source * self_loops
    predecessors = predecessors - is_source * self_loops
    to_source = successors[is_source][:, None]
    from_source = predecessors[is_source][:, None]
    source_rows = pair_counts[sources[:, 0]]
    source_columns = pair_counts.T[sources[:, 0]]

    # Terms for the source and target class totals, and the four bigrams formed by those two classes.
    gains = -2 * (delta(class_counts[sources], -counts) + delta(class_counts, counts))
    gains += delta(diagonal[sources], -to_source - from_source - self_loops) + delta(
        diagonal, successors + predecessors + self_loops
    )
    gains += delta(source_rows, from_source - successors) + delta(
        source_columns, to_source - predecessors
    )
    # Terms for their bigrams with every other class.
    for matrix, source_counts, neighbours in (
        (pair_counts, source_rows, successors),
        (pair_counts.T, source_columns, predecessors),
    ):
        neighbours = neighbours * ~is_source
        removal_gains = delta(source_counts, -neighbours)
        gains += removal_gains.sum(axis=1, keepdims=True) - removal_gains
        for other_class, column in enumerate(neighbours.T):
            nonzero = np.flatnonzero(column)
            increments, inverse = np.unique(column[nonzero], return_inverse=True)
            insertion_gains = delta(matrix[:, other_class], increments[:, None])
            insertion_gains[:, other_class] = 0
            gains[nonzero] += insertion_gains[inverse]
    gains[is_source] = 0
    gains[:, BOUNDARY] = -np.inf
    return gains


def _pair_gains(
    pair_counts: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the increase in the sum of n log n over all class bigrams from adding a unit to each class."""
    baseline = _n_log_n(pair_counts)
    diagonal = pair_counts.diagonal()
    row_gains = _n_log_n(pair_counts + successors) - baseline
    col_gains = _n_log_n(pair_counts + predecessors[:, None]) - baseline
    diagonal_gains = (
        _n_log_n(diagonal + successors + predecessors + self_loops)
        - baseline.diagonal()
    )
    return (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
        + diagonal_gains
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
