"""Batched L-BFGS optimisers that share each pass over the data.

Each optimiser is a generator: it yields a point to evaluate, receives the loss and gradient at that
point, and returns its solution. Updates and stopping criteria are the standard ones (Nocedal and
Wright, "Numerical Optimization", 3.5 and 7.2), with the constants that ``pyspark.ml`` uses.
"""

from collections import deque
from collections.abc import Callable, Generator, Iterable, Sequence
from typing import NamedTuple

import numpy as np

LossAndGradient = tuple[float, np.ndarray]
Optimiser = Generator[np.ndarray, LossAndGradient, np.ndarray]

_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 20
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9
_STEP_GROWTH_FACTOR = 1.5


class _LineSearchTrial(NamedTuple):
    step: float
    value: float
    slope: float
    gradient: np.ndarray


def run_optimisers_batched(
    optimisers: Sequence[Optimiser],
    evaluate: Callable[[list[int], np.ndarray], Iterable[LossAndGradient]],
) -> list[np.ndarray]:
    """Run all optimisers to completion, passing the active indices and points to ``evaluate``."""
    points = [next(optimiser) for optimiser in optimisers]
    active = dict(enumerate(optimisers))
    while indices := list(active):
        for index, loss_and_gradient in zip(
            indices, evaluate(indices, np.array(points)[indices])
        ):
            try:
                points[index] = active[index].send(loss_and_gradient)
            except StopIteration as stop:
                points[index] = stop.value
                del active[index]
    return points


def minimise(point: np.ndarray, max_iter: int) -> Optimiser:
    """Run L-BFGS from ``point`` until the gradient or loss converges, or ``max_iter`` is reached."""
    loss, gradient = yield point
    min_improvement = _TOLERANCE * abs(loss)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], _LOSS_HISTORY_SIZE)
    for _ in range(max_iter):
        gradient_converged = np.linalg.norm(gradient) <= max(
            _TOLERANCE * abs(loss), 1e-8
        )
        if gradient_converged or max(losses) - loss <= min_improvement:
            break
        direction = _lbfgs_direction(gradient, history)
        start = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        step = 1.0 if history else 1 / np.linalg.norm(direction)
        trial = yield from _line_search(point, direction, start, step)
        if trial is None:
            break
        history.append((trial.step * direction, trial.gradient - gradient))
        point = point + trial.step * direction
        loss = trial.value
        gradient = trial.gradient
        losses.append(loss)
    return point


def _lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the quasi-Newton search direction with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for point_delta, grad_delta in reversed(history):
        alphas.append(point_delta @ direction / (point_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        point_delta, grad_delta = history[-1]
        direction *= point_delta @ grad_delta / (grad_delta @ grad_delta)
    for (point_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - grad_delta @ direction / (point_delta @ grad_delta)
        ) * point_delta
    return direction


def _line_search(
    point: np.ndarray, direction: np.ndarray, start: _LineSearchTrial, step: float
) -> Generator[np.ndarray, LossAndGradient, _LineSearchTrial | None]:
    """Find a step meeting the strong Wolfe conditions, or ``None`` if rounding prevents progress."""
    best, bound = start, None
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        loss, gradient = yield point + step * direction
        trial = _LineSearchTrial(step, loss, gradient @ direction, gradient)
        if loss > start.value + _WOLFE_C1 * step * start.slope or loss >= best.value:
            bound = trial
        elif abs(trial.slope) <= _WOLFE_C2 * abs(start.slope):
            return trial
        else:
            if trial.slope * (bound.step - best.step if bound else 1) >= 0:
                bound = best
            best = trial
        step = _interpolate_cubic(best, bound) if bound else step * _STEP_GROWTH_FACTOR
    return None


def _interpolate_cubic(*endpoints: _LineSearchTrial) -> float:
    """Return the step minimising the cubic through two trials, clamped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda trial: trial.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    denominator = right.slope - left.slope + 2 * d2
    fraction = (right.slope + d2 - d1) / denominator if denominator else 0.5
    return right.step - width * np.clip(fraction, 0.1, 0.9)
