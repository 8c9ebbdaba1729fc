"""Baseline regressor comparison and its grid search on small generated rows, and the exact neighbour search behind its kNN model."""

import math

import numpy as np
import pytest
from fretekit.operators import least_squares as LS


def _rows(spark, n=240, dims=5, seed=7):
    """Random points with a noisy linear target; a few repeated points and one lone far point."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dims))
    x[10] = x[11]
    x[12] = x[11]
    x[20] = 40.0
    y = x @ np.arange(1, dims + 1) + rng.normal(scale=0.1, size=n)
    rows = []
    for i in range(n):
        test = i % 5 == 0
        rows.append((i, "teste" if test else "treino", -1 if test else int(i % 7 % 5), float(y[i]),
                     *[float(v) for v in x[i]]))
    cols = [f"x{j}" for j in range(dims)]
    schema = "linha long, conjunto string, fold int, tku double, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema), cols, x, y


def _brute_knn(x, y, conj, fold, k=5):
    out = {}
    train = [i for i in range(len(y)) if conj[i] == "treino"]
    for i in range(len(y)):
        partners = [j for j in train if fold[j] != fold[i]]
        d = sorted((float(np.sqrt(((x[i] - x[j]) ** 2).sum())), y[j]) for j in partners)
        out[i] = sum(v for _, v in d[:k]) / k
    return out


def test_linear_fits_from_products_equal_direct_fits(spark):
    df, cols, x, y = _rows(spark, n=200, dims=4)
    products = LS.fold_products(df, cols, "tku")
    folds = np.array([r["fold"] for r in df.orderBy("linha").collect()])
    own = folds != 2
    total = sum(p for f, p in products.items() if f != 2)
    xc, yc = x[own] - x[own].mean(axis=0), y[own] - y[own].mean()
    direct = {"linear": np.linalg.lstsq(xc, yc, rcond=None)[0], "ridge": np.linalg.solve(xc.T @ xc + 50.0 * np.eye(4), xc.T @ yc)}
    for kind, w in direct.items():
        fitted = LS.fit(total, kind, 50.0)
        assert np.allclose(fitted[1:], w, rtol=1e-6, atol=1e-9)
        assert np.isclose(fitted[0], y[own].mean() - x[own].mean(axis=0) @ w, rtol=1e-6)
        off = y[~own] - fitted[0] - x[~own] @ fitted[1:]
        assert np.isclose(LS.squared_error(products[2], fitted), (off**2).sum(), rtol=1e-6)
    lasso = LS.fit(total, "lasso", 60.0)[1:]
    slope = xc.T @ (yc - xc @ lasso) / own.sum()  # at the optimum, it balances the penalty
    assert np.allclose(slope[lasso != 0], 60 * np.sign(lasso[lasso != 0]), atol=1e-6) and (np.abs(slope) <= 60 + 1e-6).all()
    assert 0 < (lasso != 0).sum() < 4
