"""L-BFGS optimization for fitting small models to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS. The objective must return its value and gradient."""
    point, history = initial_point, deque(maxlen=12)
    value, gradient = objective(point)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(point + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            return point
        step = step_size * direction
        grad_delta = new_gradient - gradient
        improvement = value - new_value
        point = point + step
        value = new_value
        gradient = new_gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        if improvement <= tolerance * max(abs(value), 1):
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
