"""Limited-memory BFGS (L-BFGS) optimiser for smooth convex functions (Liu and Nocedal, 1989)."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_MEMORY = 8
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-6


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    iterations: int,
) -> np.ndarray:
    """Return the best parameters found, starting from zero. `objective` must return the loss and its gradient."""
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history = deque(maxlen=_MEMORY)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        params = params + step
        if loss - new_loss <= _TOLERANCE * max(abs(loss), 1):
            break
        history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the approximate inverse Hessian by two-loop recursion over recent (step, gradient difference) pairs."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    last_step, last_grad_diff = history[-1]
    result *= (last_step @ last_grad_diff) / (last_grad_diff @ last_grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
