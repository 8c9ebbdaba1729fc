"""Baseline regressors of the ton-km price, compared on held-out deliveries.

The inputs are the numeric calendar, geographic, operational and transform
features of each delivery, without any column computed from the freight paid
(those restate the target).  Missing values take the training median and every
input is scaled robustly, (x - median) / interquartile range with a zero range
left at 1; both are fitted once on the training rows, from one aggregate of
approximate quantiles, and applied as plain column expressions.

Every model is fitted on the training rows and scored on the test rows, and
cross-validated on the training rows over five folds taken from a hash of the
delivery, so the folds do not depend on partitioning.  Test rows are one more fold
that no fit may see, so the fits for the test and for the folds share their passes
over the data.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretekit.operators import least_squares as LS
from fretekit.operators import trees as T
from fretekit.operators.features import LEAKY, features_all, numeric_features
from fretekit.operators.joins import attach_row
from fretekit.operators.models import SEED, TRAIN, ml_split
from fretekit.operators.neighbors import knn_mean
from fretekit.operators.tuning import tree_errors

MODELS = ("linear", "ridge", "lasso", "random_forest", "gradient_boosting", "decision_tree", "knn")
RIDGE_ALPHA = 1.0
LASSO_ALPHA = 0.1
NEIGHBOURS = 5
FOLDS = 5
# Forest of 100 trees; boosting of 100 steps with trees of depth 3 at rate 0.1; one tree of depth 10.
ENSEMBLE, BOOSTING, TREE_DEPTH = 100, (0.1, 3, 1.0), 10
TARGET = "tku"
# Small fits submitted at once.
PARALLEL_FITS = 8


def baseline_inputs(features: DataFrame) -> list[str]:
    """Numeric model inputs that are not computed from the freight paid."""
    return [c for c in numeric_features(features) if c not in LEAKY]


def model_rows(d: DataFrame, with_test: bool = True) -> tuple[DataFrame, list[str]]:
    """Deliveries with a known target: features, ``conjunto`` and ``fold`` (-1 on test rows).

    Without a test set, all deliveries are training rows.
    """
    split = ml_split(d) if with_test else d.withColumn("conjunto", F.lit(TRAIN))
    x = features_all(split, classes=False).filter(F.col(TARGET).isNotNull())
    names = baseline_inputs(x)
    fold = F.when(F.col("conjunto") == TRAIN, F.pmod(F.xxhash64("linha"), F.lit(FOLDS))).otherwise(F.lit(-1))
    cols = [F.col(c).cast("double").alias(c) for c in names]
    return x.select("linha", "conjunto", fold.cast("int").alias("fold"), F.col(TARGET), *cols), names


def robust_scaled(rows: DataFrame, names: list[str]) -> DataFrame:
    """Impute with the training median, then scale by the training quartiles (zero range -> 1)."""
    train = rows.filter(F.col("conjunto") == TRAIN)
    med = train.agg(*[F.percentile_approx(c, 0.5, 10000).alias(f"_m{i}") for i, c in enumerate(names)])
    filled = attach_row(rows, med).select(
        "linha", "conjunto", "fold", TARGET,
        *[F.coalesce(F.col(c), F.col(f"_m{i}")).alias(c) for i, c in enumerate(names)])
    q = filled.filter(F.col("conjunto") == TRAIN).agg(
        *[F.percentile_approx(c, [0.25, 0.5, 0.75], 10000).alias(f"_q{i}") for i, c in enumerate(names)])
    out = attach_row(filled, q)
    scaled = []
    for i, c in enumerate(names):
        qs = F.col(f"_q{i}")
        iqr = qs[2] - qs[0]
        scale = F.when(iqr.isNull() | (iqr == 0), F.lit(1.0)).otherwise(iqr)
        scaled.append(((F.col(c) - F.coalesce(qs[1], F.lit(0.0))) / scale).alias(c))
    return out.select("linha", "conjunto", "fold", TARGET, *scaled)


#: Errors where there are no rows.
NO_ERRORS = {"n": 0, "sse": 0, "sst": 0, "sae": 0}


def _errors(scored: DataFrame, by: str) -> DataFrame:
    """Per ``by`` group: SSE, SST, absolute error and rows of ``previsto`` against the target."""
    err = F.col(TARGET) - F.col("previsto")
    return scored.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs(err)).alias("sae"),
                                  F.sum(err * err).alias("sse"), (F.var_pop(TARGET) * F.count(F.lit(1))).alias("sst"))


def _summary(test_err: dict, fold_err: list[dict]) -> dict:
    """Test r2, MAE, RMSE and the mean and (population) deviation of the fold r2 values."""
    def r2(e):
        return 1.0 - e["sse"] / e["sst"] if e["sst"] else None

    n = test_err["n"] or 0
    folds = [v for v in (r2(e) for e in fold_err) if v is not None]
    mean = sum(folds) / len(folds) if folds else None
    dev = math.sqrt(sum((v - mean) ** 2 for v in folds) / len(folds)) if folds else None
    return {"r2": r2(test_err), "mae": test_err["sae"] / n if n else None,
            "rmse": math.sqrt(test_err["sse"] / n) if n else None, "cv_r2_media": mean, "cv_r2_desvio": dev}


def _collect(errors: DataFrame, key: str) -> dict:
    return {r[key]: r.asDict() for r in errors.collect()}


def fit_tree_errors(data: DataFrame, fold: int) -> dict:
    """Errors of one decision tree on ``fold`` after a fit on the other training rows; fold -1 are the test rows."""
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=TARGET, predictionCol="previsto", maxDepth=TREE_DEPTH, seed=SEED)
    fitted = tree.fit(data.filter((F.col("fold") != fold) & (F.col("fold") >= 0)))
    return _collect(_errors(fitted.transform(data.filter(F.col("fold") == fold)), "fold"), "fold").get(fold, NO_ERRORS)


def evaluate_linear(scaled: DataFrame, names: list[str]) -> dict[str, dict]:
    """Scores of the least-squares, ridge and lasso fits."""
    products = LS.fold_products(scaled, names, TARGET)
    folds = [f for f in products if f >= 0]

    def fit(name: str, without: int) -> np.ndarray:
        return LS.fit(sum(products[f] for f in folds if f != without), name, {"ridge": RIDGE_ALPHA, "lasso": LASSO_ALPHA}.get(name, 0.0))

    fits = {name: fit(name, -1) for name in ("linear", "ridge", "lasso")}
    off = {name: F.col(TARGET) - sum((F.col(c) * float(w) for c, w in zip(names, own[1:])), F.lit(float(own[0]))) for name, own in fits.items()}
    absolute = scaled.filter(F.col("fold") == -1).agg(*[F.sum(F.abs(e)).alias(name) for name, e in off.items()]).first()

    def errors(name: str, fold: int, own: np.ndarray) -> dict:
        if fold not in products:
            return NO_ERRORS
        return {"n": float(products[fold][0, 0]), "sse": LS.squared_error(products[fold], own), "sst": LS.total_error(products[fold]),
                "sae": absolute[name] or 0.0}

    return {name: _summary(errors(name, -1, own), [errors(name, f, fit(name, f)) for f in folds]) for name, own in fits.items()}


def evaluate_ensembles(ranged: DataFrame, path: str) -> dict[str, dict]:
    """Scores of the forest and the boosted trees; their fits are written below the new folder ``path``."""
    spark, n = ranged.sparkSession, ranged.filter(F.col("fold") >= 0).count()
    sizes = _collect(ranged.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), (F.var_pop(TARGET) * F.count(F.lit(1))).alias("sst")), "fold")
    folds = sorted(sizes)
    T.fit_forests(ranged, n, folds, trees=ENSEMBLE).write.parquet(f"{path}/floresta")
    T.fit_boosting(ranged, n, folds, [BOOSTING], ENSEMBLE).write.parquet(f"{path}/reforco")
    found = {"random_forest": tree_errors(ranged, spark.read.parquet(f"{path}/floresta"), folds, "leaf", [1], True, [ENSEMBLE]),
             "gradient_boosting": tree_errors(ranged, spark.read.parquet(f"{path}/reforco"), folds, "setting", [0], False, [ENSEMBLE])}
    out = {}
    for name, errors in found.items():
        by_fold = {f: sizes[f] | dict(zip(("sse", "sae"), errors[0, k, :, 0, 0, 0].tolist())) for k, f in enumerate(folds)}
        out[name] = _summary(by_fold.pop(-1, NO_ERRORS), list(by_fold.values()))
    return out


def evaluate_knn(scaled: DataFrame, names: list[str], k: int = NEIGHBOURS) -> dict:
    """Exact k-nearest-neighbour mean of the target for test rows and each held-out fold.

    Test rows take partners from all training rows, a training row of fold f only from the other folds.
    """
    points = scaled.select("linha", "fold", TARGET, *[F.col(c).alias(f"z{i}") for i, c in enumerate(names)])
    found = knn_mean(points.filter(F.col("fold") >= 0), points, value=TARGET, k=k, dims=len(names), exclude="fold")
    scored = points.select("linha", "fold", TARGET).join(found, "linha").withColumnRenamed("preco_previsto", "previsto")
    errs = _collect(_errors(scored, "fold"), "fold")
    test_err = errs.pop(-1, NO_ERRORS)
    return _summary(test_err, [errs[f] for f in sorted(errs)])


def evaluate_all(scaled: DataFrame, ranged: DataFrame, names: list[str], path: str) -> dict[str, dict]:
    """Scores of every model.  ``ranged`` has the inputs' ranges of the rows in ``scaled``; fits go below ``path``."""
    data = VectorAssembler(inputCols=names, outputCol="features").transform(scaled)
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        others = [pool.submit(evaluate_linear, scaled, names), pool.submit(evaluate_ensembles, ranged, path)]
        knn = pool.submit(evaluate_knn, scaled, names)
        test, *folds = [job.result() for job in [pool.submit(fit_tree_errors, data, f) for f in range(-1, FOLDS)]]
        return {"decision_tree": _summary(test, folds), "knn": knn.result()} | others[0].result() | others[1].result()


def compare_baselines(d: DataFrame, path: str, tuning: list[dict] | None = None) -> tuple[DataFrame, str]:
    """Seven baselines ranked by test r2, and the JSON report (scores, ranking, and the best settings of a grid search)."""
    spark = SparkSession.getActiveSession()
    rows, names = model_rows(d)
    scaled = robust_scaled(rows, names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = T.range_cuts(scaled.filter(F.col("conjunto") == TRAIN), names)
        T.with_ranges(scaled, cuts, ["linha", "fold", TARGET]).write.parquet(f"{path}/faixas")
        results = evaluate_all(scaled, spark.read.parquet(f"{path}/faixas"), names, path)
    finally:
        scaled.unpersist()
    order = sorted(MODELS, key=lambda m: (-(results[m]["r2"] if results[m]["r2"] is not None else -math.inf), m))
    table = [(m, order.index(m) + 1, results[m]["r2"], results[m]["mae"], results[m]["rmse"],
              results[m]["cv_r2_media"], results[m]["cv_r2_desvio"]) for m in MODELS]
    df = spark.createDataFrame(table, "modelo string, posicao int, r2 double, mae double, rmse double, "
                                      "cv_r2_media double, cv_r2_desvio double")
    report = json.dumps({"alvo": TARGET, "entradas": names, "dobras": FOLDS, "melhor_modelo": order[0],
                         "ranking": order, "modelos": results, "ajuste": tuning})
    return df, report
