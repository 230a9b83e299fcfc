"""Newton's method with conjugate gradients, for convex losses summed over many rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MANY_PASSES = 25    # a step that takes more is worth an estimate of the curvature


class NotConverged(RuntimeError):
    """A fit ended before its gradient vanished."""


def newton_cg(loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
              curvature: Callable[[np.ndarray, np.ndarray], np.ndarray],
              start: np.ndarray, tolerance: float | np.ndarray, max_passes: int = 400,
              estimate: Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]] | None = None,
              ) -> tuple[np.ndarray, int]:
    """The minimiser of a smooth convex loss, and the number of passes over the data.

    ``loss(x)`` returns the value and the gradient, ``curvature(x, v)`` the product of the
    Hessian at ``x`` with ``v``; each call is one pass. The fit ends when every component of the
    gradient is at most ``tolerance`` (one value, or one for each) and fails if ``max_passes`` do
    not get there.

    ``estimate(x)`` may return a function that roughly undoes ``curvature(x, .)``. It is asked for
    after a step that took many passes, and makes later steps take fewer; the minimiser is the same.
    """
    undo, slow = np.copy, False
    x = start
    value, slope = loss(x)
    passes, first = 1, np.linalg.norm(slope)
    while (np.abs(slope) > tolerance).any():
        if slow and estimate:
            undo = estimate(x)
        size = np.linalg.norm(slope)
        step, rest = np.zeros_like(x), -slope
        direction, before_step = undo(rest), passes
        left = rest @ direction
        while np.linalg.norm(rest) > min(0.1, np.sqrt(size / first)) * size and passes < max_passes:
            bent = curvature(x, direction)
            passes += 1
            share = left / (direction @ bent)
            step, rest = step + share * direction, rest - share * bent
            undone = undo(rest)
            left, before = rest @ undone, left
            direction = undone + left / before * direction
        slow = passes - before_step > MANY_PASSES
        length = 1.0
        while True:
            if passes >= max_passes or length < 1e-6:
                raise NotConverged(f"largest gradient component {np.abs(slope).max():.2g} after {passes} passes")
            new_value, new_slope = loss(x + length * step)
            passes += 1
            # Close to the minimum the loss no longer resolves progress, but the gradient does.
            if (new_value <= value + 1e-4 * length * (slope @ step)
                    or np.isfinite(new_value) and np.linalg.norm(new_slope) < 0.5 * size):
                break
            length /= 2
        x, value, slope = x + length * step, new_value, new_slope
    return x, passes
