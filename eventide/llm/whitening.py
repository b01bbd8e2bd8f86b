"""Whitening embeddings: uncorrelated components of unit variance, the strongest first.

Tasks add up the covariance of their vectors, and the sums meet in rounds. Its eigenvectors are
first found in single precision. Iterations made of matrix products alone then correct them in
extended precision: each one measures how far the vectors are from being orthogonal and from
diagonalising the matrix, and roughly doubles the right digits (Ogita and Aishima, 2018). Where
eigenvalues lie too close together for that, a small eigenproblem turns the vectors within their
own space first (Ogita and Aishima, 2019).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.session import ensure_checkpoint_dir, ship_package
from eventide.sources.tables import load

COMPONENTS = 32
#: Embeddings become whole numbers of this many steps to one, from this origin; sums of them are exact.
STEPS = 64
ORIGIN = 1_000_000
#: Entries beyond this can't be told from errors, and count as not finite.
LARGEST = float(1 << 40)
#: Vectors handled at once.
ROWS = 4096
#: More sums than this meet in two rounds.
FAN_IN = 64
WIDE = np.longdouble
#: Eigenvalues this close, as a share of the largest, are told apart by a small eigenproblem alone: their products are too uncertain to divide by the gap.
CLOSE = 1e-9
#: The error left after a correction is its square, so after one this small nothing is left in double precision.
SETTLED = 3e-9


class Moments(NamedTuple):
    """How many vectors, and their sums and products of entries as distances from a whole-numbered centre."""

    n: int
    centre: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    def around(self, centre: np.ndarray) -> Moments:
        """The same moments around another centre."""
        step = self.centre - centre
        cross = np.outer(self.sums, step)
        return Moments(self.n, centre, self.sums + self.n * step, self.products + cross + cross.T + self.n * np.outer(step, step))

    def plus(self, other: Moments) -> Moments:
        other = other.around(self.centre)
        return Moments(self.n + other.n, self.centre, self.sums + other.sums, self.products + other.products)

    def covariance(self) -> np.ndarray:
        """The covariance with divisor n, in extended precision."""
        mean = self.sums.astype(WIDE) / self.n
        return self.products.astype(WIDE) / self.n - np.outer(mean, mean)


def measure(vectors: np.ndarray) -> Moments:
    """Vectors are centred before they are multiplied. Sums of whole numbers are exact up to 2**53."""
    centre = np.rint(vectors.mean(0))
    centred = vectors - centre
    return Moments(len(vectors), centre, centred.sum(0), centred.T @ centred)


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One step towards the eigenvectors: the new vectors, the eigenvalues, the gap below which two of them can't be told apart yet, and the correction's size."""
    off = np.eye(len(matrix), dtype=WIDE) - vectors.T @ vectors
    seen = vectors.T @ matrix @ vectors
    seen = (seen + seen.T) / 2  # rounding errors of one side alone would cost orthogonality
    values = np.diag(seen) / (1 - np.diag(off))
    rest = seen - np.diag(values)
    largest = np.abs(values).max()
    blurred = max(2 * (np.linalg.norm(rest.astype(float)) + largest * np.linalg.norm(off.astype(float))), CLOSE * largest)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > blurred
    turn = np.where(apart, (seen + values[None, :] * off) / np.where(apart, gaps, 1), off / 2)
    return vectors + vectors @ turn, values, blurred, float(np.abs(turn).max())


def turn_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, blurred: float) -> np.ndarray:
    """Solves a small eigenproblem for each group of eigenvalues that lie too close together, and turns their vectors by it."""
    order = np.argsort(-values)
    vectors, values = vectors[:, order], values[order]
    for members in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > blurred) + 1):
        if len(members) > 1:
            own = vectors[:, members]
            inner = own.T @ (matrix @ own) - values[members].mean() * (own.T @ own)
            size = np.abs(inner).max()
            if size > 0:
                turned = np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(float))[1][:, ::-1]
                vectors[:, members] = own @ turned.astype(WIDE)
    return vectors


def eigenvectors(covariance: np.ndarray, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in columns, both right to double precision."""
    scale = np.abs(covariance).max()
    if not scale > 0:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    matrix = covariance.astype(WIDE) / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(WIDE)
    for _ in range(steps):
        vectors, values, blurred, change = refine(matrix, vectors)
        if change < SETTLED:
            break
        vectors = turn_clusters(matrix, vectors, values, blurred)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(0))
    return (values[order] * scale).astype(float), vectors.astype(float)


def entries(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch, one to a row."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), width)


def meet(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up all moments that reach a task, one after the other."""
    total = None
    for batch in parts:
        for n, *arrays in zip(*(batch.column(c).to_pylist() for c in Moments._fields)):
            centre, sums, products = (np.frombuffer(a) for a in arrays)
            part = Moments(n, centre, sums, products.reshape(len(centre), len(centre)))
            total = total.plus(part) if total else part
    if total:
        yield row_of(total)


def row_of(moments: Moments) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([moments.n]), *(pa.array([a.tobytes()], pa.binary()) for a in moments[1:])], list(Moments._fields))


def moments_of(vectors: DataFrame, width: int, change=lambda x: x) -> Moments | None:
    """Moments of all vectors after `change`; None without vectors. One row of sums reaches the driver."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = measure(change(entries(batch.column("vector").slice(start, ROWS), width)))
                total = total.plus(part) if total else part
        if total:
            yield row_of(total)

    schema = "n long, centre binary, sums binary, products binary"
    sums = vectors.select("vector").mapInArrow(run, schema)
    tasks = vectors.rdd.getNumPartitions()
    if tasks > FAN_IN:
        sums = sums.repartition(ceil(sqrt(tasks))).mapInArrow(meet, schema)
    found = sums.repartition(1).mapInArrow(meet, schema).first()
    return found and Moments(found.n, *(np.frombuffer(a) for a in (found.centre, found.sums)), np.frombuffer(found.products).reshape(-1, len(found.centre) // 8))


def exact_deviation(vectors: np.ndarray, n: int, sums: list[int], centre: np.ndarray) -> list[int | None]:
    """The sum over all entries of (n * x - sum)**2 for each vector, or None where a long can't hold it."""
    apart = vectors - centre
    largest = n * np.abs(apart).max(1, initial=0) + max(map(abs, sums), default=0)
    fits = largest * largest * max(1, len(sums)) < 2.0 ** 62
    steps = apart.astype(np.int64) * n - np.array(sums, np.int64) if fits.any() else None
    found = (steps * steps).sum(1).tolist() if fits.any() else [0] * len(vectors)
    for k in np.flatnonzero(~fits):
        total = sum((int(x) * n - s) ** 2 for x, s in zip(apart[k].tolist(), sums))
        found[k] = total if total < 1 << 63 else None
    return found


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: id, component (from 1), n, deviation, whitened, explained and identity_error.

    whitened is the vector's place along the component, in standard deviations; explained is the
    component's share of the variance; deviation is n**2 times the vector's squared distance from the
    mean, null where a long can't hold it; identity_error tells how far the covariance of all whitened
    values is from the identity.

    Left out are vectors that are null or empty, hold null or non-finite entries or entries beyond 2**40,
    and vectors of another length than most have (of equally frequent lengths, the longest counts).
    Along a component without variance, whitened is null. Repeated rows count and stay. Other columns
    are ignored.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    kind = rows.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    finite = (rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
              .filter((F.size("vector") > 0) & usable))
    lengths = finite.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width = lengths.width
    whole = finite.filter(F.size("vector") == width).select("id", F.transform("vector", lambda c: (F.floor(c * STEPS) + ORIGIN).cast("double")).alias("vector"))

    found = moments_of(whole, width)
    values, vectors = eigenvectors(found.covariance())
    varies = values[:components] > values[0] * width * 1e-15
    centre, mean = found.centre, found.sums / found.n
    onto = vectors[:, :components] / np.sqrt(np.where(varies, values[:components], np.inf))

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - centre - mean) @ onto

    error = np.abs(moments_of(whole, width, whitened).covariance() - np.diag(varies)).max()
    explained = values[:components] / max(float(np.trace(found.covariance())), np.finfo(float).tiny)
    sums = [int(s) for s in found.sums]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(explained)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x = entries(part.column("vector"), width)
                each = np.repeat(np.arange(len(x)), many)
                shown = pa.array(whitened(x).ravel(), mask=np.tile(~varies, len(x)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), found.n)),
                     pa.array(exact_deviation(x, found.n, sums, centre), pa.int64()).take(pa.array(each)), shown, pa.array(np.tile(explained, len(x))),
                     pa.array(np.full(len(each), float(error)))], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened components of all embeddings."""
    return whiten(load(spark, data_dir, "embeddings"))
