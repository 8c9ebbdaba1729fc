"""Linear, ridge and lasso regression from sums of products.

One pass over the rows collects, for each fold, the sums of products of all inputs and the target.  A fit without some
fold uses the sum of the other folds' matrices, and its squared error on that fold follows from the fold's own
matrix, so cross-validation of any number of settings reads the data once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_products(rows: DataFrame, names: list[str], target: str) -> dict[int, np.ndarray]:
    """By fold, the matrix of sums of products of 1, the inputs and the target; no value may be missing."""
    width = len(names) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            z = np.column_stack([np.ones(batch.num_rows), *[batch.column(c).to_numpy(zero_copy_only=False) for c in [*names, target]]])
            folds = batch.column("fold").to_numpy()
            for fold in np.unique(folds).tolist():
                own = z[folds == fold]
                sums[fold] = sums.get(fold, 0) + own.T @ own
        for fold, products in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width**2, fold, np.int32)), pa.array(np.arange(width**2, dtype=np.int32)),
                                              pa.array(products.ravel())], ["fold", "place", "value"])

    found = (rows.select("fold", *names, target).mapInArrow(run, "fold int, place int, value double")
             .groupBy("fold", "place").agg(F.sum("value").alias("value")).toPandas())
    return {int(fold): own.sort_values("place")["value"].to_numpy().reshape(width, width) for fold, own in found.groupby("fold")}


def fit(products: np.ndarray, kind: str = "linear", alpha: float = 0.0) -> np.ndarray:
    """Intercept and coefficients.

    ``ridge`` adds ``alpha`` times the squared coefficients to the sum of squared errors, ``lasso`` adds ``alpha`` times their absolute
    values to half the mean squared error.  Inputs that others determine share their effect in the least-squares fit.
    """
    n, means = products[0, 0], products[0] / products[0, 0]
    centred = products - n * np.outer(means, means)
    a, b = centred[1:-1, 1:-1], centred[1:-1, -1]
    spread = np.sqrt(np.maximum(np.diag(a), 0))
    varies = spread > 1e-9 * np.sqrt(np.maximum(np.diag(products)[1:-1], 1e-300))
    scale = np.where(varies, spread, 1.0)
    w = np.zeros(len(b))
    if kind == "linear":
        w = np.where(varies, np.linalg.pinv(a / np.outer(scale, scale) * np.outer(varies, varies), 1e-11, True) @ (b / scale) / scale, 0)
    elif kind == "ridge":
        w = np.linalg.solve(a + alpha * np.eye(len(b)), b)
    else:
        a, b, size = a / n, b / n, np.diag(a) / n
        for _ in range(20_000):
            before = w.copy()
            for j in np.flatnonzero(varies):
                rest = b[j] - a[j] @ w + size[j] * w[j]
                w[j] = np.sign(rest) * max(abs(rest) - alpha, 0) / size[j]
            if np.abs((w - before) * scale).max(initial=0) <= 1e-10 * np.abs(w * scale).max(initial=1e-300):
                break
    return np.concatenate([[means[-1] - means[1:-1] @ w], w])


def squared_error(products: np.ndarray, coefficients: np.ndarray) -> float:
    """Sum of squared errors on the rows behind ``products``."""
    off = np.append(coefficients, -1.0)
    return float(off @ products @ off)


def total_error(products: np.ndarray) -> float:
    """Sum of squared differences from the mean on the rows behind ``products``."""
    return float(products[-1, -1] - products[0, -1] ** 2 / products[0, 0])
