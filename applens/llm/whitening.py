"""Whitening: project vectors on their principal components at unit variance.

The components come from an incremental eigendecomposition. Every task keeps the
eigenvectors of the vectors that it has seen and adds the next one, less the mean
so far, as a rank-one update: the new eigenvalues are the roots of the secular
equation, and directions that the vector does not touch stay as they are
(deflation). Two tasks' results are joined the same way, one eigenvector of the
second after the other. A last pass over all vectors measures their covariance in
the basis found and turns the basis by what is left (Rayleigh-Ritz), so that
rounding and the order of the rows leave no trace.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.common import outer_sums, stage, whole_vectors

_SPECTRUM = "n long, total array<long>, values array<double>, basis array<double>"
#: Halvings of the gap that holds a root; the last pass over all vectors removes what they leave.
_HALVINGS = 16


def gather_equal(values: np.ndarray, basis: np.ndarray, z: np.ndarray, close: float) -> None:
    """Turn eigenvectors of equal values so that only one of them touches the update (in place)."""
    edges = np.flatnonzero(np.diff(values) > close) + 1
    for group in np.split(np.arange(len(values)), edges):
        size = np.linalg.norm(z[group])
        if len(group) > 1 and size:
            mirror = z[group].copy()
            sign = math.copysign(1.0, mirror[-1])
            mirror[-1] += sign * size
            mirror /= np.linalg.norm(mirror)
            basis[:, group] -= 2 * np.outer(basis[:, group] @ mirror, mirror)
            z[group] = 0
            z[group[-1]] = -sign * size


def secular_roots(distance: np.ndarray, square: np.ndarray) -> np.ndarray:
    """Roots of 1 + sum(square / (pole - root)), each as its way up from the pole below it.

    ``distance[i, j]`` is pole j less pole i. Every gap between two poles holds one
    root, and the sum rises from one to the other.
    """
    gaps = np.append(distance.diagonal(1), square.sum())
    low = np.zeros(len(gaps))
    width = gaps
    for _ in range(_HALVINGS):
        width = width / 2
        middle = low + width
        low = np.where((1 / (distance - middle[:, None])) @ square < -1, middle, low)
    return low + width / 2


def add_direction(values: np.ndarray, basis: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``basis @ diag(values) @ basis.T + outer(direction, direction)``."""
    z = direction @ basis
    weight = float(z @ z)
    scale = max(float(values[-1]), weight)
    if not weight:
        return values, basis
    if (np.diff(values) <= 1e-13 * scale).any():
        basis = basis.copy()
        gather_equal(values, basis, z, 1e-13 * scale)
    touched = np.abs(z) > 1e-13 * math.sqrt(scale)
    if not touched.any():
        return values, basis
    poles, square = values[touched], z[touched] ** 2
    distance = poles - poles[:, None]
    root = secular_roots(distance, square)
    apart = distance - root[:, None]  # pole less root, one row per root
    # The update that has exactly these roots; its eigenvectors are orthogonal whatever the roots' rounding.
    np.fill_diagonal(distance, -1)
    exact = np.sqrt(np.abs(np.prod(apart / distance, axis=0)))
    turned = np.copysign(exact, z[touched]) / apart
    turned /= np.sqrt((turned * turned).sum(1))[:, None]
    if touched.all():
        return poles + root, basis @ turned.T
    values, basis = values.copy(), basis.copy()
    values[touched] = poles + root
    basis[:, touched] = basis[:, touched] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def join_spectra(one: tuple, two: tuple) -> tuple:
    """Spectrum (count, sum, eigenvalues, eigenvectors) of two sets of vectors together, from theirs."""
    (n, total, values, basis), (m, added, more, directions) = one, two
    shift = (added / m - total / n) * math.sqrt(n / (n + m) * m)
    for direction in [shift, *(directions * np.sqrt(np.maximum(more, 0))).T]:
        values, basis = add_direction(values, basis, direction)
    return n + m, total + added, values, basis


def spectrum(points: DataFrame, width: int, join: int = 16) -> tuple | None:
    """Count, exact sum, eigenvalues and eigenvectors of the scatter of all vectors ``points.x``."""

    def row(n, total, values, basis) -> pd.DataFrame:
        return pd.DataFrame({"n": [n], "total": [total], "values": [values], "basis": [basis.ravel()]})

    def learn(frames):
        n, total, values, basis = 0, np.zeros(width, np.int64), np.zeros(width), np.eye(width)
        for frame in frames:
            for x in frame["x"]:
                if n:
                    values, basis = add_direction(values, basis, (x - total / n) * math.sqrt(n / (n + 1)))
                n, total = n + 1, total + x
        if n:
            yield row(n, total, values, basis)

    def merge(frames):
        held = None
        for frame in frames:
            for n, total, values, basis in zip(frame["n"], frame["total"], frame["values"], frame["basis"]):
                new = n, total, values, basis.reshape(width, width)
                held = join_spectra(held, new) if held else new
        if held:
            yield row(*held)

    spectra = stage(points.mapInPandas(learn, _SPECTRUM), "spectra")
    while (count := spectra.count()) > 1:
        spectra = stage(spectra.repartition(-(-count // join)).mapInPandas(merge, _SPECTRUM), "spectra")
    found = spectra.first()
    return found and (found.n, np.array(found.total), np.array(found["values"]), np.reshape(found.basis, (width, width)))


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Every vector of ``vectors`` (vec_id, embedding) on its first principal components, at unit variance.

    A component c of a vector counts as x = floor(scale * c) + shift. Mean and
    covariance are those of the different vectors, each once. Returns vec_id, n
    (different vectors), deviation (sum of (n * x - sum of x)^2, null where a long
    cannot hold it), whitened and explained (arrays by falling variance; explained
    is the share of all variance) and identity_error (largest deviation of the
    whitened covariance from the identity). Vectors that are null or hold null or
    non-finite components are left out; shorter ones count as ending in zeros.
    Components without variance are null in whitened, as with equal vectors only.
    """
    result = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    points = stage(whole_vectors(vectors, scale, shift), "vectors")
    distinct = stage(points.select("x").distinct(), "distinct")
    width = distinct.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return vectors.sparkSession.createDataFrame([], result)
    n, total, _, basis = spectrum(distinct, width)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    basis = np.linalg.qr(basis)[0]
    left, turn = np.linalg.eigh(outer_sums(distinct, lambda x: centred(x) @ basis, width) / n)
    variances = left[::-1][:components]
    axes = (basis @ turn)[:, ::-1][:, :components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])])
    varied = variances > 1e-12 * max(left.sum(), 1e-300)
    whitener = axes[:, varied] / np.sqrt(variances[varied])
    kept = int(varied.sum())
    error = None
    if kept:
        error = float(np.abs(outer_sums(distinct, lambda x: centred(x) @ whitener, kept) / n - np.eye(kept)).max())
    explained = [float(v) for v in np.maximum(variances, 0) / left.sum()] if kept else [None] * len(variances)

    def project(frames):
        for frame in frames:
            if not len(frame):
                continue
            x = np.stack(frame["x"])
            apart = n * x - total
            too_large = (apart.astype(float) ** 2).sum(1) >= 2.0**63
            yield pd.DataFrame({
                "vec_id": frame["vec_id"], "n": n, "deviation": pd.arrays.IntegerArray((apart**2).sum(1), too_large),
                "whitened": [[*row, *[None] * (len(variances) - kept)] for row in (apart / n @ whitener).tolist()],
                "explained": [explained] * len(frame), "identity_error": error,
            })

    return points.mapInPandas(project, result)
