"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are first put on a grid, so that sums and products are integers and the
covariance is exact, whatever the order in which tasks add it up. Its size is
that of one vector squared, so the eigenvectors are found on Spark's driver:
first in 32-bit numbers, then corrected by the iteration of Ogita and Aishima,
which needs nothing but matrix products in a higher precision. Where
eigenvalues lie too close together for that, the small problem within their
common space is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import read_corpus
from stockroom.session import materialize

#: Grid steps in one unit of an embedding's entry.
STEPS = 64
#: Added to every grid position, which makes usual ones positive.
ORIGIN = 1_000_000
#: Leading components that are returned.
COMPONENTS = 16
#: Entries are cut to this size, far beyond any embedding's, to fit the grid's integers.
_LARGEST = float(1 << 24)
#: Eigenvalues this near, as a share of the matrix's norm, are solved together.
_CLOSE = 1e-7
#: Integers below this are exact in double precision.
_EXACT = 1 << 53


def grid_positions(vector: Column) -> Column:
    """Each entry's grid position; null if the vector or an entry is null or not finite."""
    whole = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN counts as greater
    return F.when(whole, F.transform(vector, lambda c: F.floor(
        F.greatest(F.least(c.cast("double"), F.lit(_LARGEST)), F.lit(-_LARGEST)) * STEPS) + ORIGIN))


def _rows(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame, dimensions: int, part) -> np.ndarray:
    """The sum over all vectors of what ``part`` makes of each block of them.

    Tasks add up their own blocks and each returns one row of ``dimensions``
    numbers per row of the result; Spark adds these, as decimals.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_rows(batch.column(0))).astype(object)  # integers of any size
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(np.repeat(np.arange(len(total)), dimensions), pa.int32()),
                "col": pa.array(np.tile(np.arange(dimensions), len(total)), pa.int32()),
                "value": pa.array([str(v) for v in total.ravel()], pa.string())})

    added = (vectors.select("x").mapInArrow(add_up, "row int, col int, value string")
             .groupBy("row", "col").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).toPandas())
    out = np.zeros((int(added["row"].max()) + 1, dimensions), object)
    out[added["row"], added["col"]] = [int(v) for v in added["value"]]
    return out


def _products(centre: np.ndarray):
    """Exact sums of products of centred vectors, in blocks that the numbers' type can hold."""
    def part(x: np.ndarray) -> np.ndarray:
        y = x - centre
        largest = max(1, int(np.abs(y).max()) ** 2)
        block = _EXACT // largest
        if block:
            y = y.astype(float)  # much faster to multiply than integers
        else:
            block = (1 << 63) // (largest + 1)
        return sum(((y[at: at + block].T @ y[at: at + block]).astype(np.int64).astype(object)
                    for at in range(0, len(y), block)), np.zeros((1, 1), object))
    return part


def refine(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix from approximate ones.

    ``matrix`` has the precision to reach. Each round measures how far the
    vectors are from being orthonormal and from diagonalising the matrix, and
    corrects both to first order, which doubles the right digits. Pairs of
    eigenvalues too close for a stable quotient are only made orthonormal; each
    cluster of them is then diagonalised within the space that it spans.
    """
    a = matrix.astype(np.longdouble)
    x = vectors.astype(np.longdouble)
    size = len(a)
    norm = np.sqrt((a * a).sum()) or np.longdouble(1)
    least = 64 * size * np.finfo(np.longdouble).eps * norm
    for _ in range(rounds):
        off = np.eye(size) - x.T @ x
        turned = x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(off))
        wrong = np.abs(turned - np.diag(values)).max() + norm * np.abs(off).max()
        if wrong <= least:
            break
        order = np.argsort(-values, kind="stable")
        x, off, turned, values = x[:, order], off[np.ix_(order, order)], turned[np.ix_(order, order)], values[order]
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= max(2 * size * wrong, _CLOSE * norm)
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(close, off / 2, (turned + values[None, :] * off) / gap)
        x = x + x @ step
        clusters = np.split(np.arange(size), np.flatnonzero(~np.diag(close, 1)) + 1)
        for some in clusters:
            if len(some) > 1:
                centre = values[some].mean()
                inner = x[:, some].T @ (a @ x[:, some] - centre * x[:, some])
                if np.abs(inner - np.diag(np.diag(inner))).max() > least:
                    scaled = (inner + inner.T) / np.abs(inner).max()
                    x[:, some] = x[:, some] @ np.linalg.eigh(scaled.astype(float))[1][:, ::-1]
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    return values[order], x / np.sqrt((x * x).sum(axis=0))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``embeddings`` (``vec_id``, ``embedding``) projected on their leading components.

    One row per vector and component, components numbered from 1 by falling
    variance: ``whitened`` has mean 0 and variance 1 over all different grid
    vectors, ``n`` of them, on which everything is fitted; ``deviation`` is the
    vector's squared distance from their mean, times ``n`` squared;
    ``explained`` is the component's share of the variance; ``identity_error``
    is the largest entry by which the components' covariance differs from the
    identity.

    Vectors that are null, empty, or hold nulls or non-finite entries are left
    out, and so are those of another length than most (of two equally frequent
    lengths the greater one counts). Repeated rows and null ids are kept. Where
    the vectors span fewer dimensions than ``components``, the others have a
    null ``whitened`` and explain nothing. ``deviation`` is null where it
    exceeds a long. An empty table gives an empty result.
    """
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    placed = embeddings.select("vec_id", grid_positions(F.col("embedding")).alias("x")).where("size(x) > 0")
    length = placed.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    d = length["d"]
    placed = placed.where(F.size("x") == d)
    different = materialize(placed.select("x").distinct())

    n = different.count()
    sums = _sums(different, d, lambda x: x.sum(axis=0, keepdims=True))[0]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)
    # n squared times the covariance, in integers: the centre is up to half a step from the mean
    exact = _sums(different, d, _products(centre)) * n - np.outer(rest, rest)
    # as a sum of two doubles, which together hold more digits than one
    high = exact.astype(float)
    low = np.array([[int(v) - int(h) for v, h in zip(*r)] for r in zip(exact, high)], object).astype(float)
    covariance = (high.astype(np.longdouble) + low.astype(np.longdouble)) / np.longdouble(n) / np.longdouble(n)
    values, vectors = refine(covariance, np.linalg.eigh(covariance.astype(np.float32))[1][:, ::-1])
    trace = np.trace(covariance)
    kept = min(components, d)
    spanned = int((values[:kept] > 1e-13 * d * trace).sum())
    share = [float(v / trace) if k < spanned else 0.0 for k, v in enumerate(values[:kept])]
    projection = (vectors[:, :spanned] / np.sqrt(values[:spanned])).astype(float)
    offset = rest.astype(float) / n

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - offset) @ projection

    error = _identity_error(different, project, spanned, n) if spanned else 0.0
    total = np.array([int(s) for s in sums], np.int64)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column(1))
            away = n * x - total
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            out = np.full((len(x), kept), np.nan)
            out[:, :spanned] = project(x)
            many = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(many)), pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                pa.array(np.full(len(many), n), pa.int64()),
                pa.array((away * away).sum(axis=1)[many], pa.int64(), mask=~fits[many]),
                pa.array(out.ravel(), pa.float64(), from_pandas=True),
                pa.array(np.tile(share, len(x)), pa.float64()), pa.array(np.full(len(many), error), pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return placed.mapInArrow(transform, schema)


def _identity_error(vectors: DataFrame, project, size: int, n: int) -> float:
    """The largest entry of the projected vectors' covariance minus the identity."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, products = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            if len(batch):
                w = project(np.stack(batch["x"]))
                sums += w.sum(axis=0)
                products += w.T @ w
        yield pd.DataFrame({"at": np.arange(size * (size + 1)), "value": np.concatenate([sums, products.ravel()])})

    added = (vectors.select("x").mapInPandas(add_up, "at int, value double")
             .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas()["value"].to_numpy())
    mean = added[:size] / n
    return float(np.abs(added[size:].reshape(size, size) / n - np.outer(mean, mean) - np.eye(size)).max())


def embedding_whitening(spark: SparkSession, base: str) -> DataFrame:
    """The leading whitened components of all embeddings."""
    return whiten(read_corpus(spark, base, "embeddings"))
