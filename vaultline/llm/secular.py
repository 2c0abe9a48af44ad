"""Eigenvalues and eigenvectors of a symmetric matrix after a rank-one update."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles - root`` for each root of 1 + sum(weights / (poles - x)) = 0, one row a root.

    There is one root above each pole and below the next. It is sought as a distance from the nearer of both, so that
    small distances keep their precision. A rational function with the same two poles leads to the next
    guess; halving the interval steps in where it leaves it.
    """
    n = len(poles)
    if n == 1:
        return -weights[None]
    at = np.arange(n)
    width = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - (poles + width / 2)[:, None])).sum(1)
    right = (middle < 0) & (at < n - 1)
    far = poles - poles[at + right][:, None]
    below, above = far[at, at], np.where(right, 0.0, width)
    low = np.where(right, -width / 2, np.where(middle < 0, width / 2, 0))
    high = np.where(right, 0, np.where(middle < 0, width, width / 2))
    x = (low + high) / 2
    own = np.tril(np.ones((n, n), bool))
    for _ in range(80):
        gap = far - x[:, None]
        parts = weights / gap
        value = 1 + parts.sum(1)
        done = np.abs(value) <= 4 * _EPS * n * (1 + np.abs(parts).sum(1))
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value > 0, x, high)
        slopes = parts / gap
        slope, left = slopes.sum(1), np.where(own, slopes, 0).sum(1)
        near, next_ = below - x, above - x
        a = (near + next_) * value - near * next_ * slope
        b = near * next_ * value
        c = value - near * left - next_ * (slope - left)
        root = np.sqrt(np.abs(a * a - 4 * b * c))
        with np.errstate(all="ignore"):
            guess = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        done |= np.abs(guess - x) <= 1e-8 * np.abs(x)  # errors are squared from step to step
        x = np.where((guess > low) & (guess < high), guess, np.where(done, x, (low + high) / 2))
        if done.all():
            break
    return far - x[:, None]


def _merge_equal(values: np.ndarray, axes: np.ndarray, shares: np.ndarray, least: float) -> None:
    """Turn the axes of equal eigenvalues so that the update touches only the last of each group."""
    ends = np.flatnonzero(np.append(np.diff(values) > least, True)) + 1
    for low, high in zip(np.append(0, ends[:-1]), ends):
        length = np.linalg.norm(shares[low:high])
        if high - low == 1 or not length:
            continue
        mirror = shares[low:high].copy()
        mirror[-1] += np.copysign(length, mirror[-1])
        axes[:, low:high] -= np.outer(axes[:, low:high] @ mirror, mirror) * (2 / (mirror @ mirror))
        shares[high - 1] = -np.copysign(length, shares[high - 1])
        shares[low:high - 1] = 0


def rank_one_update(values: np.ndarray, axes: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``A + outer(added, added)`` from those of A: ascending values, eigenvectors as columns.

    The new eigenvalues solve the secular equation. Directions that the update doesn't touch, and all but one of those with
    equal eigenvalues, stay out of it. The weights are computed again from the roots, which keeps the new vectors at
    right angles.
    """
    shares = axes.T @ added
    total = float(shares @ shares)
    if not total:
        return values, axes
    least = 8 * _EPS * max(values[-1], total)
    if (np.diff(values) <= least).any():
        axes = axes.copy()
        _merge_equal(values, axes, shares, least)
    live = np.abs(shares) * np.sqrt(total) > least
    if not live.any():
        return values, axes
    poles, n = values[live], int(live.sum())
    gap = _secular_roots(poles, shares[live] ** 2)
    roots = poles - gap[np.arange(n), np.arange(n)]
    # Factors of one weight a column, paired so that each quotient is positive and of moderate size.
    between = np.ones((n, n))
    between[:-1] = np.where(np.tril(np.ones((n, n), bool))[:-1], (poles[1:, None] - poles), (poles[:-1, None] - poles))
    between[between == 0] = 1
    weights = np.sqrt(np.abs(np.prod(-gap / between, axis=0))) * np.sign(shares[live])
    turn = weights / gap
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    values, new = values.copy(), axes.copy()
    values[live], new[:, live] = roots, axes[:, live] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], new[:, order]
