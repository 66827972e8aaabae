"""Whitening of embeddings by an eigendecomposition that grows with the data.

Each partition keeps the count, sums and spectrum of the vectors it has seen.
A vector changes a covariance by a centred rank-one term, and the new spectrum
comes from the roots of the secular equation; components that the term doesn't
touch are deflated. Blocks of rows are first reduced to as many rows as there
are dimensions, which leaves their scatter as it is. Partial spectra are merged
in groups by further rank-one updates until one is left.

Rounding adds up over so many updates, so a last pass over the data projects
the covariance onto the merged components and solves that small problem
(Rayleigh-Ritz), which gives the components to double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.session import run_dir

BLOCK_ROWS = 4096
MERGED_AT_ONCE = 32
#: A root can lie within the square of the rounding error from an old eigenvalue.
_HALVINGS = 110

SPECTRUM = "n long, sums array<long>, variances array<double>, components array<double>"


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(d) + z z'`` for rising ``d``, and the matrix of ``eigenvalue[j] - d[i]``.

    The roots lie between neighbouring ``d``. Each is kept as its distance from the
    nearer one, so that differences stay exact to rounding.
    """
    upper = np.append(d[1:], d[-1] + z2.sum())
    middle = (upper - d) / 2

    def f(near: np.ndarray, x: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return 1 + (z2[:, None] / (d[:, None] - near - x)).sum(axis=0)

    from_below = f(d, middle) >= 0
    from_below[-1] = True
    near = np.where(from_below, d, upper)
    low = np.where(from_below, 0.0, d - upper + middle)
    high = np.where(from_below, middle, 0.0)
    high[-1] = z2.sum()
    for _ in range(_HALVINGS):
        x = (low + high) / 2
        above = f(near, x) >= 0
        low, high = np.where(above, low, x), np.where(above, x, high)
    x = np.where(from_below, high, low)
    return near + x, x - (d[:, None] - near)


@dataclass
class Spectrum:
    """Count, exact sums and the scatter's spectrum of some vectors of whole numbers."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def add_term(self, v: np.ndarray) -> None:
        """Add the rank-one term ``v v'`` to the scatter."""
        d, q = self.variances, self.components
        z = q.T @ v
        small = 8 * np.finfo(float).eps * max(float(d[-1]), float(v @ v))
        # Turn equal eigenvalues' components so that the term touches one of them only.
        for same in np.split(np.arange(len(d)), np.flatnonzero(np.diff(d) > small) + 1):
            length = float(np.linalg.norm(z[same]))
            if len(same) > 1 and length > 0:
                mirror = z[same].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                q[:, same] -= np.outer(q[:, same] @ mirror, mirror * (2 / (mirror @ mirror)))
                z[same] = 0
                z[same[-1]] = float(q[:, same[-1]] @ v)
        live = np.flatnonzero(np.abs(z) > np.finfo(float).eps * np.linalg.norm(v))
        if not len(live):
            return
        d = d.copy()
        roots, gaps = secular_roots(d[live], z[live] ** 2)
        k = len(live)
        if k > 1:
            # The term for which the computed roots are exact gives orthogonal components.
            others = (d[live][None, :] - d[live][:, None])[~np.eye(k, dtype=bool)].reshape(k, k - 1)
            exact = np.sqrt(np.abs(np.prod(gaps[:, :-1] / others, axis=1) * gaps[:, -1]))
            turned = np.copysign(exact, z[live])[:, None] / np.where(gaps == 0, small or 1e-300, gaps)
            q[:, live] = q[:, live] @ (turned / np.linalg.norm(turned, axis=0))
        d[live] = roots
        order = np.argsort(d)
        self.variances, self.components = d[order], q[:, order]

    def merge(self, other: Spectrum) -> Spectrum:
        """Take in another spectrum, one component at a time, and the distance of the means."""
        if other.n and self.n:
            apart = other.sums / other.n - self.sums / self.n
            self.add_term(apart * np.sqrt(self.n * (other.n / (self.n + other.n))))
        for variance, component in zip(other.variances, other.components.T, strict=True):
            if variance > 0:
                self.add_term(component * np.sqrt(variance))
        self.n, self.sums = self.n + other.n, self.sums + other.sums
        return self

    def add_rows(self, x: np.ndarray) -> Spectrum:
        """Take in a block of vectors."""
        block = Spectrum.empty(x.shape[1])
        block.n, block.sums = len(x), x.sum(axis=0)
        for row in np.linalg.qr(x - block.sums / len(x), mode="r"):
            block.add_term(row)
        return self.merge(block) if self.n else block

    def batch(self) -> pa.RecordBatch:
        lists = [pa.array([x.ravel()]) for x in (self.sums, self.variances, self.components)]
        return pa.RecordBatch.from_arrays([pa.array([self.n], pa.int64()), *lists], names=["n", "sums", "variances", "components"])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _spectra(size: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Spectrum.empty(size)
        for batch in batches:
            x = _matrix(batch["x"], size)
            for first in range(0, len(x), BLOCK_ROWS):
                total = total.add_rows(x[first : first + BLOCK_ROWS])
        if total.n:
            yield total.batch()

    return rows


def _merged(size: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, sums, variances, components in zip(*(batch[c] for c in ("n", "sums", "variances", "components")), strict=True):
                arrays = [np.array(x.values.to_numpy()) for x in (sums, variances, components)]
                part = Spectrum(n.as_py(), arrays[0], arrays[1], arrays[2].reshape(size, size))
                total = part if total is None else total.merge(part)
        if total is not None:
            yield total.batch()

    return rows


def merged_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all vectors ``x``; partial ones are merged in rounds, never all in one task."""
    spark = vectors.sparkSession
    folder, i = run_dir(spark, "spectra"), 0
    vectors.select("x").mapInArrow(_spectra(size), SPECTRUM).write.parquet(f"{folder}/{i}")
    while (n := (parts := spark.read.parquet(f"{folder}/{i}")).count()) > 1:
        i += 1
        parts.repartition(-(-n // MERGED_AT_ONCE)).mapInArrow(_merged(size), SPECTRUM).write.parquet(f"{folder}/{i}")
    row = parts.first()
    return Spectrum(row["n"], np.array(row["sums"]), np.array(row["variances"]), np.array(row["components"]).reshape(size, size))


def projected_covariance(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """The covariance of the vectors ``x``, centred and projected on the columns of ``basis``."""
    size, k = basis.shape

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            y = (_matrix(batch["x"], size) - mean) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], names=["at", "part"])

    sums = vectors.select("x").mapInArrow(rows, "at long, part double").groupBy("at").agg(F.sum("part").alias("total"))
    out = np.zeros(k * k)
    for row in sums.collect():
        out[row["at"]] = row["total"]
    return out.reshape(k, k) / n


def whole_numbers(df: DataFrame, vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """Add ``x``: each entry times ``scale``, rounded down. Rows whose vector can't be used are dropped."""
    v = F.col(f"`{vector_col}`")
    usable = v.isNotNull() & F.forall(v, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return df.where(usable).withColumn("x", F.transform(v, lambda c: F.floor(c.cast("double") * scale)))


def whitened(df: DataFrame, components: int = 4, vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """Project vectors onto their leading components, each scaled to unit variance.

    Entries count in steps of ``1 / scale``. Mean, covariance and components are
    those of the distinct vectors, each taken once. Rows whose vector is NULL,
    empty, holds a NULL or non-finite entry, or has another length than most
    distinct vectors (ties: the longest) are dropped.

    Returns the given columns with ``whitened``, an array of one struct per
    component, largest variance first: ``component`` from 1, ``value``, and
    ``explained``, its share of the variance. Beside it stand ``n``, the number of
    distinct vectors; ``deviation``, the sum over dimensions of the squares of
    ``n * x`` minus the sum, in steps, exact, or NULL if too large for a long; and
    ``identity_error``, by how much the covariance of the values differs from the
    identity at most. Components without variance are left out. Columns of these
    names are replaced.
    """
    spark = df.sparkSession
    added = ["whitened", "n", "deviation", "identity_error"]
    given = [F.col(f"`{c}`") for c in df.columns if c not in added]
    rows = whole_numbers(df.select(F.struct(*given).alias("row"), F.col(f"`{vector_col}`").alias("vector")), "vector", scale)
    folder = run_dir(spark, "whitening")
    rows.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    lengths = distinct.groupBy(F.size("x").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    rows, distinct = rows.where(F.size("x") == size), distinct.where(F.size("x") == size)

    n, sums = 0, np.zeros(size, dtype=np.int64)
    basis, shares, error = np.zeros((size, 0)), np.zeros(0), None
    if size:
        total = merged_spectrum(distinct, size)
        n, sums = total.n, total.sums
        orthogonal = np.linalg.qr(total.components)[0]
        variances, turn = np.linalg.eigh(projected_covariance(distinct, sums / n, orthogonal, n))
        top = [i for i in np.argsort(-variances)[:components] if variances[i] > size * np.finfo(float).eps * variances.max()]
        basis = orthogonal @ turn[:, top] / np.sqrt(variances[top])
        shares = variances[top] / variances.sum()
        if top:
            error = float(np.abs(projected_covariance(distinct, sums / n, basis, n) - np.eye(len(top))).max())

    kind = pa.struct({"deviation": pa.int64(), "values": pa.list_(pa.float64())})

    def values(column: pa.Array) -> pa.Array:
        x = _matrix(column, size)
        apart = x * n - sums
        fits = (x.astype(float) * n - sums) ** 2 @ np.ones(size) < 2.0**63
        # Added up entry by entry: a matrix product may round equal vectors differently by their place in the batch.
        projected = np.zeros((len(x), basis.shape[1]))
        for entries, weights in zip((x - sums / n).T, basis):
            projected += np.outer(entries, weights)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * basis.shape[1], pa.int32()), pa.array(projected.ravel()))
        return pa.StructArray.from_arrays([pa.array((apart**2).sum(axis=1), mask=~fits), lists], fields=list(kind))

    found = rows.select("row", F.arrow_udf(values, "struct<deviation:long,values:array<double>>")("x").alias("found"))
    explained = F.array(*[F.lit(float(s)) for s in shares]).cast("array<double>")
    each = F.transform("found.values", lambda v, i: F.struct((i + 1).alias("component"), v.alias("value"), F.get(explained, i).alias("explained")))
    return found.select("row.*", each.alias("whitened"), F.lit(n).cast("long").alias("n"), "found.deviation", F.lit(error).cast("double").alias("identity_error"))
