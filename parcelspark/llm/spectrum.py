"""Eigenvectors of a scatter matrix, kept up to date while vectors arrive one by one.

A new vector changes the matrix by one centred outer product. In the basis of
the old eigenvectors that is a diagonal matrix plus a product z zT, whose
eigenvalues are the roots of the secular equation 1 + sum(z_i^2 / (d_i - x)) = 0,
one between each pair of old eigenvalues. Entries of z that are next to nothing,
and all but one of those that share an eigenvalue, stay out of it (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps


def _roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The secular equation's roots, and how far every pole lies above each of them (roots x poles).

    Root i lies above pole i and below the next; the last one at most the sum of
    the squares above the last pole. Each step solves the equation with two poles
    only that has the same value and slopes, and halves the bracket where that
    leaves it.
    """
    k = len(poles)
    gaps = np.append(np.diff(poles), squares.sum())
    middle = 1 + (squares / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    far = middle < 0
    near = np.arange(k) + (far & (np.arange(k) < k - 1))
    seen = poles - poles[near][:, None]
    low = np.where(far, np.where(near > np.arange(k), -gaps / 2, gaps / 2), 0.0)
    high = np.where(far, np.where(near > np.arange(k), 0.0, gaps), gaps / 2)
    x = (low + high) / 2
    lower = np.tri(k, dtype=bool)
    left = np.diagonal(seen)
    right = np.append(np.diagonal(seen, 1), np.inf)
    last = np.arange(k) == k - 1
    for _ in range(60):
        away = seen - x[:, None]
        terms = squares / away
        value = 1 + terms.sum(axis=1)
        open_roots = np.abs(value) > 4 * _EPS * k * (1 + np.abs(terms).sum(axis=1))
        if not open_roots.any():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slopes = terms / away
        a_slope = np.where(lower, slopes, 0).sum(axis=1)
        b_slope = slopes.sum(axis=1) - a_slope
        p, q = left - x, np.where(last, 0.0, right - x)
        a, b = a_slope * p * p, b_slope * q * q
        c = value - a_slope * p - b_slope * q
        # c + a / (p - t) + b / (q - t) = 0 for the step t; without a pole above, c + a / (p - t) = 0.
        half = (c * (p + q) + a + b) / 2
        product = c * p * q + a * q + b * p
        root = np.sqrt(np.maximum(half * half - c * product, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(last, p + a / c, np.where(half > 0, product / (half + root), (half - root) / c))
        new = x + step
        inside = (new > low) & (new < high)
        x = np.where(open_roots, np.where(inside, new, (low + high) / 2), x)
    return poles[near] + x, seen - x[:, None]


def add_product(values: np.ndarray, basis: np.ndarray, vector: np.ndarray, weight: float = 1.0
                ) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors (columns) after adding ``weight`` times the vector's outer product."""
    z = basis.T @ vector * np.sqrt(weight)
    size = float(z @ z)
    if size == 0:
        return values, basis
    tiny = 8 * _EPS * max(float(values[-1]), size)
    joins = np.flatnonzero(np.diff(values) <= tiny)
    if len(joins):  # turn each run of equal eigenvalues so that only its last axis meets the vector
        basis = basis.copy()
        for run in np.split(joins, np.flatnonzero(np.diff(joins) > 1) + 1):
            axes = slice(run[0], run[-1] + 2)
            mirror = z[axes].copy()
            length = np.linalg.norm(mirror)
            if length == 0:
                continue
            sign = 1.0 if mirror[-1] >= 0 else -1.0
            mirror[-1] += sign * length
            basis[:, axes] -= np.outer(basis[:, axes] @ mirror, mirror * (2 / (mirror @ mirror)))
            z[axes] = 0
            z[run[-1] + 1] = -sign * length
    moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > tiny)
    poles, part = values[moved], z[moved]
    roots, away = _roots(poles, part * part)
    # The vector for which these roots are exact: it makes the new eigenvectors orthogonal to working precision.
    gaps = poles[:, None] - poles
    np.fill_diagonal(gaps, 1.0)
    exact = np.copysign(np.sqrt(np.abs(np.prod(away / gaps, axis=0))), part)
    turn = exact[:, None] / away.T
    turn /= np.linalg.norm(turn, axis=0)
    values, basis = values.copy(), basis.copy()
    values[moved] = roots
    basis[:, moved] = basis[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number and sums of the vectors seen so far, and the eigenvalues and eigenvectors of their scatter."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        """No vectors yet."""
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def add(self, row: np.ndarray) -> None:
        """Take in one vector of whole numbers."""
        if self.n:
            away = (self.n * row - self.sums) / self.n
            self.values, self.basis = add_product(self.values, self.basis, away, self.n / (self.n + 1))
        self.n += 1
        self.sums = self.sums + row

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum: one step for each of its axes, and one for the means' distance."""
        if self.n and other.n:
            away = self.sums / self.n - other.sums / other.n
            self.values, self.basis = add_product(
                self.values, self.basis, away, self.n * other.n / (self.n + other.n))
        for value, axis in zip(other.values, other.basis.T, strict=True):
            if value > 0:
                self.values, self.basis = add_product(self.values, self.basis, axis, float(value))
        self.n += other.n
        self.sums = self.sums + other.sums
