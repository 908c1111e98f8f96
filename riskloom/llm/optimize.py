"""Limited-memory BFGS (Liu and Nocedal, 1989), which fits a linear model in few passes over its data."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Objective, x0: np.ndarray, max_passes: int, tolerance: float
) -> np.ndarray:
    """Minimise a function that returns its loss and gradient, calling it at most ``max_passes`` times.

    Stops early once a step's expected decrease, relative to the loss, is at most ``tolerance``.
    """
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=_HISTORY_SIZE)
    step = _compute_lbfgs_step(gradient, history)
    for _ in range(max_passes - 1):
        expected_decrease = -gradient @ step
        if expected_decrease <= tolerance * abs(loss):
            break
        new_loss, new_gradient = objective(x + step)
        if not new_loss <= loss - _SUFFICIENT_DECREASE * expected_decrease:
            step = step / 2
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
        step = _compute_lbfgs_step(gradient, history)
    return x


def _compute_lbfgs_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton step by two-loop recursion over past steps ``s`` and gradient differences ``y``."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1e-12)
    step, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ step / (s @ y))
        step = step - alphas[-1] * y
    s, y = history[-1]
    step = step * (s @ y) / (y @ y)
    for (s, y), alpha in zip(history, reversed(alphas)):
        step = step + (alpha - y @ step / (s @ y)) * s
    return step
