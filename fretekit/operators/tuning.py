"""Grid search of the baseline regressors, with many settings read off each fit.

``search`` scores every setting on the same five folds of all deliveries.  A forest is grown once per fold and least leaf
size; depths, least split sizes and numbers of trees are read off it.  A boosted ensemble of 200 steps gives the scores at
50 and 100 steps, too.  Ridge and lasso are solved from sums of products.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretekit.operators import least_squares as LS
from fretekit.operators import trees as T

FOLDS = range(5)
STAGES = (50, 100, 200)
DEPTHS, SPLITS, LEAVES = (5, 10, 15, None), (2, 5, 10), (1, 2, 4)
BOOSTING = list(product((0.01, 0.1, 0.2), (3, 5, 7), (0.8, 0.9, 1.0)))  # learning rate, depth, share of rows
ALPHAS = {"ridge": (0.1, 1.0, 10.0, 100.0), "lasso": (0.001, 0.01, 0.1, 1.0)}
PARAMETERS = {"n_estimators": "int", "max_depth": "int", "min_samples_split": "int", "min_samples_leaf": "int",
              "learning_rate": "double", "subsample": "double", "alpha": "double"}
SCORES = ", ".join(["modelo string", *[f"{p} {k}" for p, k in PARAMETERS.items()], "cv_r2_media double, cv_r2_desvio double, posicao int"])
#: Scoring jobs submitted at once.
JOBS = 3


def fold_r2(errors: np.ndarray, totals: Sequence[float]) -> tuple[float | None, float | None]:
    """Mean and standard deviation of r2 over the folds whose target varies."""
    r2 = [1 - e / t for e, t in zip(errors, totals) if t > 0]
    return (float(np.mean(r2)), float(np.std(r2))) if r2 else (None, None)


def _fold_trees(fits: DataFrame, fold: int, column: str, value: int) -> list[bytes]:
    own = fits.where((F.col("fold") == fold) & (F.col(column) == value)).select("tree", "nodes").collect()
    return [r.nodes for r in sorted(own, key=lambda r: r.tree)]


def tree_errors(ranged: DataFrame, fits: DataFrame, folds: Sequence[int], column: str, values: Sequence[int], mean: bool,
                stages: Sequence[int], **cuts) -> np.ndarray:
    """Errors on each fold of the ensembles fitted without it: by ``values`` of ``column``, fold, then as in ``squared_errors``."""

    def score(part: tuple[int, int]) -> np.ndarray:
        value, fold = part
        return T.squared_errors(ranged.where(F.col("fold") == fold), _fold_trees(fits, fold, column, value), stages, mean, **cuts)

    with ThreadPoolExecutor(JOBS) as pool:
        found = list(pool.map(score, product(values, folds)))
    return np.stack(found).reshape(len(values), len(folds), *found[0].shape)


def search(scaled: DataFrame, ranged: DataFrame, names: list[str], path: str) -> list[dict]:
    """Scores of all settings.

    ``scaled`` has the prepared inputs ``names``, ``ranged`` their ranges; both have ``fold`` and ``tku``.  Fits are written
    below the new folder ``path``.
    """
    spark, n = ranged.sparkSession, ranged.count()
    products = LS.fold_products(scaled, names, "tku")
    folds = [f for f in FOLDS if f in products]
    totals = [LS.total_error(products[f]) for f in folds]
    out = []
    for model, alphas in ALPHAS.items():
        for alpha in alphas:
            errors = [LS.squared_error(products[f], LS.fit(sum(products[g] for g in folds if g != f), model, alpha)) for f in folds]
            out.append({"modelo": model, "alpha": alpha, "scores": fold_r2(errors, totals)})

    T.fit_forests(ranged, n, folds, LEAVES, STAGES[-1]).write.parquet(f"{path}/forests")
    T.fit_boosting(ranged, n, folds, BOOSTING, STAGES[-1]).write.parquet(f"{path}/boosting")
    forests = tree_errors(ranged, spark.read.parquet(f"{path}/forests"), folds, "leaf", LEAVES, True, STAGES, depths=DEPTHS, splits=SPLITS)
    for (i, leaf), (s, stage), (d, depth), (k, split) in product(*map(enumerate, (LEAVES, STAGES, DEPTHS, SPLITS))):
        out.append({"modelo": "random_forest", "n_estimators": stage, "max_depth": depth, "min_samples_split": split,
                    "min_samples_leaf": leaf, "scores": fold_r2(forests[i, :, 0, s, d, k], totals)})
    boosted = tree_errors(ranged, spark.read.parquet(f"{path}/boosting"), folds, "setting", range(len(BOOSTING)), False, STAGES)
    for (i, (rate, depth, share)), (s, stage) in product(enumerate(BOOSTING), enumerate(STAGES)):
        out.append({"modelo": "gradient_boosting", "n_estimators": stage, "learning_rate": rate, "max_depth": depth, "subsample": share,
                    "scores": fold_r2(boosted[i, :, 0, s, 0, 0], totals)})
    return out


def score_table(spark: SparkSession, scores: list[dict]) -> DataFrame:
    """One row per setting, ranked within its model."""
    place, rows = dict.fromkeys((s["modelo"] for s in scores), 0), []
    for s in sorted(scores, key=lambda s: -np.inf if s["scores"][0] is None else s["scores"][0], reverse=True):
        place[s["modelo"]] += 1
        rows.append((s["modelo"], *[s.get(p) for p in PARAMETERS], *s["scores"], place[s["modelo"]]))
    return spark.createDataFrame(rows, SCORES)


def save_best(best: dict, scaled: DataFrame, ranged: DataFrame, names: list[str], cuts: dict, path: str) -> None:
    """Fit a setting on all rows and write the model and its metadata to ``path``."""
    spark, model = ranged.sparkSession, best["modelo"]
    meta = {k: v for k, v in best.items() if v is not None} | {"entradas": names, "cortes": cuts}
    if model in ALPHAS:
        meta["coeficientes"] = LS.fit(sum(LS.fold_products(scaled, names, "tku").values()), model, best["alpha"]).tolist()
    elif model == "random_forest":
        T.fit_forests(ranged, ranged.count(), [-1], [best["min_samples_leaf"]], best["n_estimators"]).write.parquet(f"{path}/arvores")
    else:
        setting = (best["learning_rate"], best["max_depth"], best["subsample"])
        T.fit_boosting(ranged, ranged.count(), [-1], [setting], best["n_estimators"]).write.parquet(f"{path}/arvores")
    spark.createDataFrame([(json.dumps(meta),)], "metadados string").coalesce(1).write.text(f"{path}/metadados")


def predict_saved(path: str, rows: DataFrame) -> DataFrame:
    """Predictions (``linha``, ``previsto``) of a model that ``save_best`` wrote; linear models expect prepared inputs."""
    spark = rows.sparkSession
    meta = json.loads(spark.read.text(f"{path}/metadados").first()[0])
    if "coeficientes" in meta:
        first, *others = meta["coeficientes"]
        return rows.select("linha", sum((F.col(c) * w for c, w in zip(meta["entradas"], others)), F.lit(first)).alias("previsto"))
    forest = meta["modelo"] == "random_forest"
    saved = [r.nodes for r in sorted(spark.read.parquet(f"{path}/arvores").collect(), key=lambda r: r.tree)]
    limits = {"depths": [meta.get("max_depth")], "splits": [meta["min_samples_split"]]} if forest else {}
    ranged = T.with_ranges(rows, meta["cortes"], ["linha"])
    return T.predict(ranged, saved, meta["n_estimators"], forest, **limits)
