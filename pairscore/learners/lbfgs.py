"""Generator-based L-BFGS. The caller supplies the gradients, so multiple fits can share one pass over the data."""

import math
import tempfile
from collections import deque
from collections.abc import Generator, Sequence
from typing import BinaryIO

import numpy as np

_HISTORY_SIZE = 10
_MAX_TRIALS = 20
# Wolfe condition constants for the line search: sufficient decrease (c1) and curvature (c2).
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9

Minimization = Generator[np.ndarray, tuple[float, np.ndarray], tuple[np.ndarray, bool]]


class _StepHistory(Sequence):
    """Ring buffer of the most recent (step, gradient difference, curvature) tuples, oldest first.

    The history is twenty times the size of the parameter vector and many fits run at once, so it is spilled to disk.
    """

    def __init__(self, file: BinaryIO):
        self._file, self._kept = file, deque()

    def __len__(self) -> int:
        return len(self._kept)

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray, float]:
        offset, shape, dtype, curvature = self._kept[index]
        self._file.seek(offset)
        self._file.readinto(pair := np.empty(shape, dtype))
        return *pair, curvature

    def append(self, step: np.ndarray, grad_diff: np.ndarray, curvature: float) -> None:
        pair = np.stack([step, grad_diff])
        offset = (
            self._kept.popleft()[0]
            if len(self) == _HISTORY_SIZE
            else len(self) * pair.nbytes
        )
        self._file.seek(offset)
        self._file.write(pair)
        self._kept.append((offset, pair.shape, pair.dtype, curvature))


def minimize(point: np.ndarray, max_iterations: int, tolerance: float) -> Minimization:
    """Yield points to evaluate, receive each ``(loss, gradient)`` via ``send``, and return ``(best_point, stalled)``.

    The optimizer converges when the gradient norm, or the relative decrease in loss over the history
    window, is within ``tolerance``. It stalls when a line search finds no acceptable step.
    """
    with tempfile.TemporaryFile() as file:
        return (
            yield from _run_lbfgs(point, max_iterations, tolerance, _StepHistory(file))
        )


def _run_lbfgs(
    point: np.ndarray, max_iterations: int, tolerance: float, history: _StepHistory
) -> Minimization:
    loss, gradient = yield point
    losses = deque([math.inf], maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        if (
            np.linalg.norm(gradient) <= tolerance
            or losses[0] - loss <= tolerance * loss
        ):
            break
        direction = _compute_search_direction(gradient, history)
        slope = float(gradient @ direction)
        step_size = 1.0
        lower_bound = 0.0
        upper_bound = math.inf
        for _ in range(_MAX_TRIALS):
            trial = point + step_size * direction
            trial_loss, trial_gradient = yield trial
            if not trial_loss <= loss + _WOLFE_C1 * step_size * slope:
                upper_bound = step_size
            elif trial_gradient @ direction < _WOLFE_C2 * slope:
                lower_bound = step_size
            else:
                break
            step_size = min(2 * step_size, (lower_bound + upper_bound) / 2)
        else:
            return point, True
        step = trial - point
        grad_diff = trial_gradient - gradient
        if (curvature := float(step @ grad_diff)) > 0:
            history.append(step, grad_diff, curvature)
        del step, grad_diff
        losses.append(loss)
        point = trial
        loss = trial_loss
        gradient = trial_gradient
    return point, False


def _compute_search_direction(
    gradient: np.ndarray, history: _StepHistory
) -> np.ndarray:
    """Compute the descent direction from the step history using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(float(step @ direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / float(grad_diff @ grad_diff)
    for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - float(grad_diff @ direction) / curvature) * step
    return direction
