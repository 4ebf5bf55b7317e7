"""Minimise a smooth loss function over a bounded training sample."""

import logging
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

log = logging.getLogger(__name__)

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    loss_fn: LossFunction, init_params: np.ndarray, max_steps: int = 3000
) -> np.ndarray:
    """Find the parameters that minimise ``loss_fn`` using L-BFGS.

    ``loss_fn`` must return the loss and its gradient. Logs a warning if the fit has not converged
    after ``max_steps``.
    """
    params, (loss, gradient) = init_params, loss_fn(init_params)
    history = deque(maxlen=12)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        next_loss, next_gradient = loss_fn(params + step)
        while not next_loss <= loss + 1e-4 * (gradient @ step) and step.any():
            step = step / 2
            next_loss, next_gradient = loss_fn(params + step)
        if loss - next_loss <= 1e-8 * max(1.0, abs(loss)):
            return params + step
        if step @ (next_gradient - gradient) > 1e-12:
            history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    log.warning("the fit has not converged after %d steps", max_steps)
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
