"""Batched Viterbi decoding with a fixed penalty for each label transition."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def decode_best_runs(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each sequence's highest-scoring path as runs of (start row, end row, label).

    Sequence i spans rows ``bounds[i]`` to ``bounds[i + 1]`` of ``scores``, which has one column per
    label. Ties prefer the current label, then the lowest label index.
    """
    relative_scores = _forward_pass(scores, bounds, penalty)
    switch_points = [np.flatnonzero(column < -penalty) for column in relative_scores.T]
    for begin, end in pairwise(bounds.tolist()):
        runs = []
        while end > begin:
            label = int(relative_scores[end - 1].argmax())
            num_earlier = switch_points[label].searchsorted(end)
            start = max(
                begin,
                int(switch_points[label][num_earlier - 1]) + 1 if num_earlier else 0,
            )
            runs.append((start, end, label))
            end = start
        yield runs[::-1]


def _forward_pass(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best path score ending at each row and label, relative to that row's maximum.

    Rows are reordered by time step, longest sequence first, so that one contiguous slice holds a
    step for all sequences that reach it.
    """
    lengths = np.diff(bounds)
    steps = np.arange(len(scores)) - np.repeat(bounds[:-1], lengths)
    step_bounds = np.r_[0, np.bincount(steps).cumsum()]
    positions = step_bounds[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, positions] = scores.T
    previous = np.zeros((len(trellis), len(lengths)), scores.dtype)
    for begin, end in pairwise(step_bounds.tolist()):
        current = trellis[:, begin:end]
        current += np.maximum(previous[:, : end - begin], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return trellis[:, positions].T
