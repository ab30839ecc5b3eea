"""Whitening of embeddings through an accurate singular value decomposition.

Whitened vectors have components without correlation and with variance 1.
The directions come from the singular vectors of the centred table, never
from its covariance matrix, whose squaring would halve the digits:

1. Blockwise QR: every task reduces its centred rows to a triangle no larger
   than the number of dimensions, and triangles are stacked and reduced again
   until one is left.
2. Householder reflections turn that triangle into a bidiagonal matrix.
3. The differential qd algorithm with shifts (Fernando and Parlett, "Accurate
   Singular Values and Differential qd Algorithms", 1994) finds its singular
   values to high relative accuracy.
4. A twisted factorisation (Dhillon and Parlett, "Orthogonal Eigenvectors and
   Relative Gaps", 2003) gives the vector of each value.

Only steps 2 to 4 run on one machine, on a matrix whose size depends on the
number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.sources.workspace import materialize

#: Triangles that one task stacks and reduces.
FAN_IN = 32
EPS = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    """``directions`` has one column per component, scaled to give variance 1."""
    rows: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector.cast("array<double>"), good) & (F.size(vector) > 0), F.lit(False))


def fit_whitening(vectors: DataFrame, *, vector_col: str = "embedding", components: int = 8) -> Whitening:
    """Learn the first ``components`` directions, by falling variance, from all vectors.

    Vectors that are null, empty or hold a null or non-finite entry are left
    out, and so are those of another length than the most common one.  Repeated
    rows count each time.  Directions without variance do not exist, so there
    may be fewer; without any vector there are none.
    """
    rows = vectors.where(is_finite(F.col(vector_col))).select(F.col(vector_col).cast("array<double>").alias("v"))
    n, sums = vector_sums(rows)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0))
    values, vectors_ = right_singular(triangle(rows.where(F.size("v") == len(sums)), sums / n), components)
    variances = values ** 2 / n
    total = variances.sum()
    found = [j for j in range(vectors_.shape[1]) if variances[j] > len(sums) * EPS * total]
    return Whitening(n, sums, vectors_[:, found] / np.sqrt(variances[found]), variances[found] / (total or 1.0))


def vector_sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sum of the vectors of the most common length."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, list] = {}
        for batch in batches:
            for length, part in batch["v"].groupby(batch["v"].map(len)):
                count, sums = found.get(length, (0, 0.0))
                found[length] = [count + len(part), sums + np.stack(part.to_list()).sum(axis=0)]
        yield pd.DataFrame([(length, n, sums) for length, (n, sums) in found.items()], columns=["length", "n", "sums"])

    parts = materialize(rows.mapInPandas(add, "length int, n long, sums array<double>"), "sums")
    common = parts.groupBy("length").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "length").first()
    if common is None:
        return 0, np.zeros(0)
    totals = (parts.where(F.col("length") == common["length"]).select(F.posexplode("sums").alias("at", "x"))
              .groupBy("at").agg(F.sum("x").alias("x")).collect())
    return common["n"], np.array([r["x"] for r in sorted(totals)])


def triangle(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The triangular factor of the centred rows.  A factor's own rows can be
    stacked with others and reduced the same way."""
    def reduced(centre: np.ndarray | float):
        def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            factor = np.zeros((0, len(mean)))
            for batch in batches:
                if len(batch):
                    factor = np.linalg.qr(np.vstack([factor, np.stack(batch["v"].to_list()) - centre]), mode="r")
            if len(factor):
                yield pd.DataFrame({"v": list(factor)})
        return reduce

    factors = materialize(rows.mapInPandas(reduced(mean), "v array<double>"), "triangles")
    blocks = factors.count() / len(mean)
    while blocks > 1:
        blocks = ceil(blocks / FAN_IN)
        factors = factors.repartition(blocks).mapInPandas(reduced(0.0), "v array<double>")
    found = np.array([r["v"] for r in factors.collect()]).reshape(-1, len(mean))
    return np.vstack([found, np.zeros((max(len(mean) - len(found), 0), len(mean)))])


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All singular values, falling, and the right singular vectors of the first ``count``."""
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))[:, :count]
    diagonal, above, basis = bidiagonal(matrix / scale)
    # A zero on the diagonal stands for a value of 0; one this small has no influence on the others.
    q = np.maximum(diagonal ** 2, EPS ** 4)
    squares = np.array(sorted(qd_values(q, above ** 2), reverse=True))
    return scale * np.sqrt(squares), basis @ twisted_vectors(q, np.copysign(np.abs(above) / np.sqrt(q[:-1]), above * diagonal[:-1]), squares[:count])


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right basis of the bidiagonal form, by
    Householder reflections from both sides."""
    a, basis = matrix.astype(float), np.eye(matrix.shape[1])
    for k in range(len(a)):
        mirror = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(mirror, mirror @ a[k:, k:])
        mirror = reflector(a[k, k + 1:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(1).copy(), basis


def reflector(x: np.ndarray) -> np.ndarray:
    """The unit normal of the mirror that turns ``x`` into its first axis."""
    normal = x.copy()
    if len(x):
        normal[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(normal)
    return normal / size if size else normal


def qd_values(q: np.ndarray, e: np.ndarray) -> list[float]:
    """Squared singular values of a bidiagonal matrix with squared entries ``q``
    on and ``e`` above the diagonal.

    A step without a shift gives the reciprocals of the inverse's diagonal.  The
    reciprocal of their sum never exceeds the smallest value, so it is always a
    safe shift, and it closes in on that value.  Blocks part where ``e`` vanishes.
    """
    found, blocks = [], [(list(map(float, q)), list(map(float, e)), 0.0)]
    while blocks:
        q, e, shift = blocks.pop()
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS ** 2 * (shift + min(q[i], q[i + 1]))), None)
        if len(q) == 1:
            found.append(shift + q[0])
        elif cut is not None:
            blocks += [(q[:cut + 1], e[:cut], shift), (q[cut + 1:], e[cut + 1:], shift)]
        else:
            _, _, inverse = qd_step(q, e, 0.0)
            step = (1 - 4 * EPS) / sum(1 / d for d in inverse)
            while True:
                new_q, new_e, pivots = qd_step(q, e, step)
                if min(pivots) >= 0:
                    break
                step = step / 2 if step > EPS * shift else 0.0
            tiny = np.finfo(float).tiny
            blocks.append(([max(x, tiny) for x in new_q], new_e, shift + step))
    return found


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One transform of the differential qd algorithm; all ``pivots`` are
    positive if the shift is below the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    pivots = [d]
    for here, following in zip(e, q[1:]):
        new_q.append(d + here)
        ratio = following / new_q[-1] if new_q[-1] else float("inf")
        new_e.append(here * ratio)
        d = d * ratio - shift
        pivots.append(d)
    return [*new_q, d], new_e, pivots


def twisted_vectors(q: np.ndarray, lower: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of ``L D L'`` for ``values``, with ``D = diag(q)`` and
    ``lower`` below the unit diagonal of ``L``.

    The factorisations from the top and from the bottom meet where the
    residual is smallest.  Vectors of nearly equal values are kept at right
    angles, meeting elsewhere if they would coincide.
    """
    vectors: list[np.ndarray] = []
    for j, value in enumerate(values):
        down, up, residual = twisted(q, lower, value)
        close = [v for v, other in zip(vectors, values[:j]) if other - value <= 1e-3 * other]
        for meet in np.argsort(np.abs(residual)):
            vector = np.zeros(len(q))
            vector[meet] = 1.0
            for i in range(meet - 1, -1, -1):
                vector[i] = -down[i] * vector[i + 1]
            for i in range(meet, len(q) - 1):
                vector[i + 1] = -up[i] * vector[i]
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in close:
                    vector = vector - (vector @ other) * other
            if np.linalg.norm(vector) > 0.1:
                break
        vectors.append(vector / np.linalg.norm(vector))
    return np.array(vectors).T.reshape(len(q), -1)


def twisted(q: np.ndarray, lower: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom of ``L D L' - value``, and
    the residual of meeting at each place."""
    n, tiny = len(q), EPS * EPS * value + np.finfo(float).tiny
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    top, bottom = np.full(n, -value), np.full(n, q[-1] - value)
    for i in range(n - 1):
        down[i] = q[i] * lower[i] / ((top[i] + q[i]) or tiny)
        top[i + 1] = down[i] * lower[i] * top[i] - value
    for i in range(n - 2, -1, -1):
        ratio = q[i] / ((q[i] * lower[i] ** 2 + bottom[i + 1]) or tiny)
        up[i] = lower[i] * ratio
        bottom[i] = bottom[i + 1] * ratio - value
    return down, up, top + bottom + value


def whiten(vectors: DataFrame, model: Whitening, *, vector_col: str = "embedding", as_col: str = "whitened") -> DataFrame:
    """The rows whose vector the model fits, all columns kept, with the
    whitened vector as ``as_col``."""
    mean = model.sums / max(model.rows, 1)

    @F.pandas_udf("array<double>")
    def project(found: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(found.to_list()) - mean) @ model.directions)) if len(found) else found

    vector = F.col(vector_col)
    return (vectors.where(is_finite(vector) & (F.size(vector) == len(mean)) & F.lit(model.directions.size > 0))
            .withColumn(as_col, project(vector.cast("array<double>"))))


def identity_error(whitened: DataFrame, components: int, *, vector_col: str = "whitened") -> DataFrame:
    """One row, ``identity_error``: how far the covariance of whitened vectors is
    from the identity matrix in its worst entry."""
    part = lambda i: F.get(vector_col, F.lit(i))
    errors = [F.abs(F.covar_pop(part(i), part(j)) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*errors, F.lit(0.0))).alias("identity_error"))
