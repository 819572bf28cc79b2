"""Whitening of embeddings: projections on their leading principal components, scaled to variance 1.

Components are turned to whole steps (``floor(steps * c)``), so sums are exact in any order. The model is
fitted on every distinct vector once. Partitions add up their share of the covariance, which has as many
entries as a vector squared whatever the number of rows; only the final one reaches the driver, where
:mod:`~crowdsift.llm.spectrum` finds the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift.llm.common import stored
from crowdsift.llm.spectrum import leading
from crowdsift.llm.vectors import usable


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learns: distinct vectors and their sums by dimension; the components as rows, with
    their eigenvalues and shares of the variance; and how far the whitened covariance is from the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def steps(table: DataFrame, per_unit: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps, of the rows whose vector can be used: see
    :func:`~crowdsift.llm.vectors.usable`."""
    return usable(table).select("vec_id", F.transform("vector", lambda c: F.floor(c * per_unit)).alias("x"))


def _from_mean(x: pd.Series, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each vector's difference from the mean, in exact integers."""
    return n * np.stack(x.to_list()).astype(np.int64) - sums


def _covariance(distinct: DataFrame, size: int, rows: Callable[[pd.Series], np.ndarray]) -> np.ndarray:
    """The sum of ``r * rᵀ`` over the ``size`` columns that ``rows`` makes of a batch of vectors."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for frame in frames:
            if len(frame):
                centred = rows(frame["x"])
                total += centred.T @ centred
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    parts = distinct.select("x").mapInPandas(partial, "i int, j int, v double")
    total = np.zeros((size, size))
    for row in parts.groupBy("i", "j").agg(F.sum("v").alias("v")).toLocalIterator():
        total[row["i"], row["j"]] = row["v"]
    return (total + total.T) / 2


def fit(rows: DataFrame, k: int = 4) -> Whitening | None:
    """Learn up to ``k`` components from the distinct vectors in ``rows`` (``x``). None without rows.

    There are fewer components if the vectors have fewer dimensions or vary in fewer directions. A
    vector's entries times the number of vectors must stay below 2**63.
    """
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return None
    by_place = distinct.select(F.posexplode("x").alias("place", "step")).groupBy("place").agg(F.sum("step").alias("sum"))
    sums = np.array([row["sum"] for row in by_place.orderBy("place").collect()], np.int64)
    covariance = _covariance(distinct, len(sums), lambda x: _from_mean(x, n, sums) / n) / n
    values, components = leading(covariance, k)
    model = Whitening(n, sums, components, values, values / max(np.trace(covariance), np.finfo(float).tiny))
    if not len(values):
        return model
    # The mean of the whitened vectors is 0 up to rounding, so they are centred as they are.
    whitened = _covariance(distinct, len(values), lambda x: _projected(_from_mean(x, n, sums), model)) / n
    return Whitening(*list(vars(model).values())[:-1], float(np.abs(whitened - np.eye(len(values))).max()))


def _projected(from_mean: np.ndarray, model: Whitening) -> np.ndarray:
    return from_mean / model.n @ model.components.T / np.sqrt(model.values)


def whiten(rows: DataFrame, model: Whitening | None) -> DataFrame:
    """``vec_id``, ``whitened`` (one number for each component) and ``deviation`` of every row.

    The deviation is the exact sum of ``(n * x - sum)**2`` over the dimensions, null if it is above the
    range of a long. Without a model, that is without rows, nothing is returned.
    """

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if model is None or frame.empty:
                continue
            from_mean = _from_mean(frame["x"], model.n, model.sums)
            # Integers wrap around, so the sum is exact whenever the result fits, which the floats tell.
            fits = (from_mean.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            exact = pd.Series((from_mean**2).sum(axis=1)).astype("Int64").where(fits)
            yield pd.DataFrame({"vec_id": frame["vec_id"].to_numpy(), "whitened": list(_projected(from_mean, model)), "deviation": exact})

    return rows.select("vec_id", "x").mapInPandas(apply, "vec_id long, whitened array<double>, deviation long")
