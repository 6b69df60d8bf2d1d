"""Whiten embeddings: covariances from variances of sums (polarisation), then projection on unit-variance components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderline.sources.workspace import new_run_dir

GRID = 256  # steps per unit that components are rounded down to, so that all sums are exact
BLOCK_NUMBERS = 1 << 21  # numbers held at a time while squaring
_SAFE = 1 << 62


def gridded(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)``: every vector on the integer grid; those that are null or hold null or non-finite entries are left out.

    Shorter vectors count as ending in zeros.  Entries beyond a long's range on
    the grid stay at its ends.
    """
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = vectors.where(F.coalesce(fine, F.lit(False))).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID)).alias("x"))
    width = kept.agg(F.max(F.size("x"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))
    return kept.withColumn("x", F.when(F.size("x") < width, F.concat("x", zeros)).otherwise(F.col("x")))


def _stacked(column: pd.Series) -> Iterator[np.ndarray]:
    """The vectors of one batch as matrices of bounded size; whole numbers without bound where squares might not fit 64 bits."""
    width = max(len(column.iloc[0]), 1) if len(column) else 1
    step = max(1, BLOCK_NUMBERS // width)
    for i in range(0, len(column), step):
        yield np.stack(column.iloc[i : i + step].to_numpy()).astype(np.int64)


def _exact(values: np.ndarray, factor: int) -> np.ndarray:
    """``values`` as they are where ``factor`` times their largest size fits 64 bits, else as Python numbers."""
    largest = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
    return values if factor * largest < _SAFE else values.astype(object)


def _squares(values: np.ndarray) -> np.ndarray:
    """Exact sum of squares per column."""
    largest = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
    values = values if largest * largest * max(len(values), 1) < _SAFE else values.astype(object)
    return (values * values).sum(axis=0)


def _totals(fit: DataFrame, add: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Sum over the fit list of the row of numbers that ``add(vectors)`` makes of each block; one partial sum per task and number."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for block in _stacked(batch.x):
                total = total + add(block).astype(object)
        if not isinstance(total, int):
            yield pd.DataFrame({"at": np.arange(len(total)), "total": [Decimal(int(t)) for t in total]})

    summed = fit.mapInPandas(partial, "at long, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    return [int(r.total) for r in summed.orderBy("at").collect()]


def centred_squares(block: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Summed squares of each centred dimension and of its sum with each later one: (0), (0, 1), (0, 2) ... (1), (1, 2) ..."""
    y, rows = _exact(block, 4) - centre, []
    for i in range(y.shape[1]):
        rows += [_squares(y[:, i : i + 1]), _squares(y[:, i + 1 :] + y[:, i : i + 1])]
    return np.concatenate(rows) if rows else np.zeros(0, np.int64)


@dataclass
class Whitening:
    """Fit of a list of ``n`` distinct vectors with ``sums`` per dimension: eigenvalues in falling order, unit eigenvectors as columns, and the total variance."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Exact squared deviation ``|n x - sums|^2`` of each row, and its whitened values (0 along components without variance)."""
        sums = np.array(self.sums, object if max(map(abs, self.sums), default=0) >= _SAFE else np.int64)
        away = _exact(x, 2 * self.n) * self.n - sums
        scale = np.divide(1.0, np.sqrt(self.values), out=np.zeros_like(self.values), where=self.values > 0)
        return [int(d) for d in _squares(away.T)], (away / self.n).astype(float) @ self.vectors * scale


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Principal components of the distinct vectors ``fit(x)``; None where there are none.

    Each dimension is centred on the whole number next to its mean.  One pass
    sums the squares of all centred dimensions and of all their pairwise
    sums, and cov(a, b) is half of var(a + b) - var(a) - var(b).  All of this
    is exact; what the centre misses of the mean is taken off exactly, too.
    The driver gets one number per pair of dimensions, however many vectors
    there are.
    """
    n = fit.count()
    if not n:
        return None
    sums = _totals(fit, lambda block: _exact(block, len(block)).sum(axis=0))
    middle = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, middle)]
    centre = np.array(middle, np.int64)
    pairs = list(combinations_with_replacement(range(len(sums)), 2))
    scatter = {  # n^2 times the variance of a dimension, or of the sum of two
        (i, j): n * square - (rest[i] if i == j else rest[i] + rest[j]) ** 2 for (i, j), square in zip(pairs, _totals(fit, lambda block: centred_squares(block, centre)))
    }
    covariance = np.zeros((len(sums), len(sums)))
    for (i, j), s in scatter.items():
        covariance[i, j] = covariance[j, i] = s / n**2 if i == j else (s - scatter[i, i] - scatter[j, j]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components].copy(), vectors[:, ::-1][:, :components].copy()
    trace = float(np.trace(covariance))
    values[values <= 1e-13 * trace] = 0.0  # nothing but rounding
    model = Whitening(n, sums, values, vectors, trace)
    model.identity_error = _identity_error(fit, model)
    return model


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest difference between the identity and the covariance of the whitened fit list, over components with variance."""
    live = np.flatnonzero(model.values > 0)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(live) + 1, len(live)))
        for batch in batches:
            for block in _stacked(batch.x):
                z = model.project(block)[1][:, live]
                total += np.vstack([z.T @ z, z.sum(axis=0)])
        yield pd.DataFrame({"total": [total.ravel()]})

    if not len(live):
        return 0.0
    entries = fit.mapInPandas(partial, "total array<double>").select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    total = np.array([r.total for r in entries]).reshape(-1, len(live)) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(live))).max())


def _whitened(x: Column, model: Whitening) -> Column:
    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def project(column: pd.Series) -> pd.DataFrame:
        rows = []
        for block in _stacked(column):
            deviation, z = model.project(block)
            rows += zip(map(Decimal, deviation), z)
        return pd.DataFrame(rows, columns=["deviation", "whitened"])

    return project(x)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` per usable row of ``vectors(vec_id, embedding)`` and component.

    The components are fitted on the distinct vectors, so that copies do not
    count; ``n`` is their number.  ``deviation`` is exact, the squared
    distance from the mean times ``n`` squared.  ``explained`` is a
    component's share of the total variance.  Rows may repeat an id or a
    vector; each gives its own results.  Where all vectors are equal, every
    whitened value and share is 0.  Without usable vectors there are no rows.
    """
    spark, rows = vectors.sparkSession, gridded(vectors)
    path = new_run_dir(spark, "whitening")
    rows.select("x").distinct().write.parquet(path)
    model = fit_whitening(spark.read.schema("x array<bigint>").parquet(path), components)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    share = F.array(*[F.lit(float(v / model.trace) if model.trace else 0.0) for v in model.values])
    found = rows.select("vec_id", _whitened(F.col("x"), model).alias("w")).select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", F.get(share, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")
    )
