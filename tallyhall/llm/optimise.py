"""Minimise a smooth convex function of a few parameters."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

HISTORY_SIZE = 20
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-12


def minimise(
    objective: Objective, x0: np.ndarray, max_iter: int = 100, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise ``objective``, which returns (value, gradient), using L-BFGS with a backtracking line search."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        new_value, new_gradient = objective(x + direction)
        while not new_value <= value + SUFFICIENT_DECREASE * step_size * (
            gradient @ direction
        ):
            step_size /= 2
            if step_size < MIN_STEP_SIZE:
                return x
            new_value, new_gradient = objective(x + step_size * direction)
        step = step_size * direction
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        improvement = value - new_value
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result
