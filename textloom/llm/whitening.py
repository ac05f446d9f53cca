"""Whiten embeddings along the directions in which they vary most.

The directions are the leading eigenvectors of the covariance, found without
ever building it.  A block of vectors Q is multiplied by the covariance in one
distributed pass: every task adds up z (z'Q) over its centred rows z, and Spark
sums these blocks, which have one row per dimension however large the table is.
A Chebyshev polynomial of such products damps the part of the spectrum that is
not wanted, a QR step keeps the block orthogonal, and a Rayleigh-Ritz step
reads eigenvectors from it.  This repeats until the residuals, which bound the
error of every eigenvalue, are down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import keep_columns, read_corpus, stored

_SLICE = 1 << 13
_EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """What whitens a vector x: (x - sums / n) @ axes / sqrt(values)."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def _matrices(vectors: pa.Array) -> Iterator[np.ndarray]:
    """The rows of an Arrow list column, some at a time."""
    for at in range(0, len(vectors), _SLICE):
        part = vectors.slice(at, _SLICE)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _summed(vectors: DataFrame, width: int, add: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``add`` of all rows: one row of ``width`` values per dimension."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in _matrices(batch.column(0)):
                total = add(rows) if total is None else total + add(rows)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, total.T)],
                                             names=["dimension", *[f"c{k}" for k in range(width)]])

    schema = "dimension int, " + ", ".join(f"c{k} {kind}" for k in range(width))
    sums = vectors.mapInArrow(partial, schema).groupBy("dimension").agg(*[F.sum(f"c{k}") for k in range(width)])
    return np.array([row[1:] for row in sorted(sums.collect())])


def _filtered(product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, cut: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, applied to ``block``: small on
    eigenvalues from 0 to ``cut``, growing fast above, and about 1 at ``top``.
    ``image`` is the covariance times ``block``."""
    half = cut / 2
    first = scale = half / (top - half)
    before, now = block, (image - half * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (product(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def fit_whitening(vectors: DataFrame, components: int = 4, guard: int = 20, degree: int = 8, seed: int = 13) -> Whitening:
    """Fit to the only column of ``vectors``: arrays of one length without nulls.

    Up to ``components`` directions are found, fewer if the vectors vary in
    fewer.  ``guard`` more take part in the search, which speeds it up where
    eigenvalues lie close.  Sums of whole numbers are exact.
    """
    whole = vectors.schema[0].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    n = vectors.count()
    sums = _summed(vectors, 1, lambda rows: rows.sum(0)[:, None], "long" if whole else "double")[:, 0] if n else np.zeros(0)
    mean = sums / max(n, 1)
    if not len(sums):
        return Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)

    def product(block: np.ndarray) -> np.ndarray:
        def add(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ block)
        return _summed(vectors, block.shape[1], add, "double") / n

    trace = float(_summed(vectors, 1, lambda rows: ((rows - mean) ** 2).sum(0)[:, None], "double").sum() / n)
    size = min(len(sums), components + guard)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(sums), size)))[0]
    wanted, last = min(components, size), np.inf
    while True:
        image = product(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = float(values[0])
        error = float(np.linalg.norm(image - block * values, axis=0)[:wanted].max())
        # Below 1e-9 an error that no longer halves is one of rounding.
        if error <= 8 * _EPS * top or (error <= 1e-9 * top and error > last / 2) or size == len(sums):
            break
        last = error
        cut = max(float(values[-1]), top * 1e-6)
        block = np.linalg.qr(_filtered(product, block, image, cut, top, degree) if cut < top else image)[0]
    held = values[:wanted] > max(trace, 0.0) * 1e-12
    axes, values = block[:, :wanted][:, held], values[:wanted][held]
    scaled = axes / np.sqrt(values)
    off = scaled.T @ product(scaled) - np.eye(len(values)) if len(values) else np.zeros((1, 1))
    return Whitening(n, sums, axes, values, trace, float(np.abs(off).max()))


def whitened(vector: Column, fit: Whitening) -> Column:
    """``vector`` in the directions of ``fit``, each with variance 1."""
    mean, axes = fit.sums / max(fit.n, 1), fit.axes / np.sqrt(fit.values)
    width = axes.shape[1]

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        flat = [((rows - mean) @ axes).reshape(-1) for rows in _matrices(vectors)]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * width), np.concatenate([*flat, np.zeros(0)]))

    return project(vector)


def _deviation(vector: Column, fit: Whitening) -> Column:
    """Squared distance of n times a vector from the sums, exact; null where a
    long can't hold it."""
    n, sums = fit.n, fit.sums

    @F.arrow_udf("bigint")
    def distance(vectors: pa.Array) -> pa.Array:
        exact, rough = [np.zeros(0, np.int64)], [np.zeros(0)]
        for rows in _matrices(vectors):
            exact.append(((rows * n - sums) ** 2).sum(1))
            rough.append(((rows * float(n) - sums) ** 2).sum(1))
        return pa.array(np.concatenate(exact), mask=np.concatenate(rough) >= 2.0**63)

    return distance(vector)


def whole_vectors(embeddings: DataFrame, vector: str = "embedding", steps: int = 256) -> DataFrame:
    """``embeddings`` with ``x``: the entries of ``vector`` in whole steps of
    1 / ``steps``, rounded down.

    Rows go whose vector is null or holds a null or an entry that isn't finite.
    Short vectors count as ending in zeros.  A column called x is replaced."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    held = embeddings.where(F.col(vector).isNotNull() & F.forall(vector, entry))
    x = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * steps))
    held = held.select(*[F.col(c) for c in keep_columns(held, ["x"])], x.alias("x"))
    longest = held.agg(F.max(F.size("x"))).first()[0] or 0
    return held.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions in which the distinct ones
    vary most, a row for each; no rows where they don't vary at all."""
    rows = whole_vectors(read_corpus(spark, data_dir, "embeddings")).select("vec_id", "x")
    fit = fit_whitening(stored(rows.select("x").distinct()))
    shares = F.array(*[F.lit(float(v / fit.trace)) for v in fit.values]).cast("array<double>")
    found = rows.select("vec_id", _deviation(F.col("x"), fit).alias("deviation"), whitened(F.col("x"), fit).alias("along"))
    return found.select("vec_id", "deviation", F.posexplode("along").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("k")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
