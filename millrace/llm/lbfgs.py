"""Limited-memory BFGS (Nocedal, 1980) minimisation of smooth functions, for models fitted on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 150,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise `objective`, which returns (value, gradient), starting from `x0`, and return the final iterate."""
    x, history = x0, deque(maxlen=10)
    value, gradient = objective(x)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            # A large trial step may overflow. It then fails the Armijo condition and the step is halved.
            with np.errstate(all="ignore"):
                next_value, next_gradient = objective(x + step)
            if next_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        improvement = value - next_value
        x = x + step
        value = next_value
        gradient = next_gradient
        if improvement <= tolerance * max(1.0, abs(value)):
            break
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion over recent updates."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
