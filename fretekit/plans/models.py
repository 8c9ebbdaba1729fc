"""Queries that train, save, load and apply the models.

A fitted model is saved under the session's shared folder, keyed by the input
folder, the sizes and modification times of the export's files, and the model settings;
later queries on the same input load it instead of training again.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretekit.operators import backtest
from fretekit.operators import carriers as C
from fretekit.operators import models as MD
from fretekit.plans import tables
from fretekit.sources import api
from fretekit.sources.sinks import run_folder, shared_dir, write_json_report, write_table

MODEL_VERSION = "4"


def model_dir(spark: SparkSession, base: str, name: str) -> str:
    return os.path.join(shared_dir(spark), "modelos", f"{name}-{tables.export_fingerprint(spark, base, name, MODEL_VERSION)}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def save_price_model(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Train the price forest, save model, metadata (features, metrics) and importances under ``out``."""
    d = tables.deliveries(spark, base)
    model, _scored, metrics = MD.train_price_model(d)
    metrics = metrics.persist()
    model.write().overwrite().save(os.path.join(out, "modelo"))
    meta = MD.model_metadata(MD.price_features(), metrics, modelo="RandomForestRegressor", arvores=100,
                             profundidade=10, semente=MD.SEED, alvo="tku")
    write_json_report(spark.createDataFrame([(meta,)], "metadados string"), os.path.join(out, "metadados"))
    write_table(MD.importances(model, MD.price_features()), os.path.join(out, "importancias"))
    write_table(metrics, os.path.join(out, "metricas"))
    metrics.unpersist()
    return spark.read.parquet(os.path.join(out, "metricas"))


def price_model(spark: SparkSession, base: str) -> PipelineModel:
    """The saved price model for this input, trained and saved first when missing."""
    out = model_dir(spark, base, "preco_rf")
    if not _exists(spark, os.path.join(out, "metricas", "_SUCCESS")):
        save_price_model(spark, base, out)
    return PipelineModel.load(os.path.join(out, "modelo"))


def ml_encode(spark: SparkSession, base: str) -> DataFrame:
    return MD.ml_encode(tables.deliveries(spark, base))


def ml_split(spark: SparkSession, base: str) -> DataFrame:
    return MD.ml_split(tables.deliveries(spark, base)).select("linha", "conjunto")


def train_price_model(spark: SparkSession, base: str) -> DataFrame:
    """Error of the price forest on training and test deliveries (model saved with its metadata)."""
    price_model(spark, base)
    out = model_dir(spark, base, "preco_rf")
    return spark.read.parquet(os.path.join(out, "metricas")).select("conjunto", "linhas", "mae", "rmse", "r2")


def price_model_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Errors of the price model on every quarter, fitted on the deliveries before it."""
    return backtest.price_model_backtest(tables.deliveries(spark, base))


def predict_price(spark: SparkSession, base: str) -> DataFrame:
    return MD.predict_price(price_model(spark, base), tables.deliveries(spark, base))


def incoming_freight_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quotes of the saved price model for the freights landed from the API."""
    return MD.quote_freights(price_model(spark, base), api.bronze_records(tables.api_records(spark, base)))


def _overpriced(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries well above their predicted price, with the columns that the reports need."""
    return MD.overpriced(MD.predict_price(price_model(spark, base), tables.deliveries(spark, base), MD.REPORT_COLUMNS))


def overprice_opportunities(spark: SparkSession, base: str) -> DataFrame:
    return MD.overprice_opportunities(_overpriced(spark, base))


def prediction_savings(spark: SparkSession, base: str) -> DataFrame:
    return MD.prediction_savings(_overpriced(spark, base))


def top_overpriced_routes(spark: SparkSession, base: str) -> DataFrame:
    return MD.top_overpriced(_overpriced(spark, base))


def top_savings_routes(spark: SparkSession, base: str) -> DataFrame:
    return MD.top_savings_routes(_overpriced(spark, base))


def _carrier_rows(spark: SparkSession, base: str) -> DataFrame:
    d = tables.deliveries(spark, base)
    labels = C.carrier_priority_label(d, C.carrier_scorecard(d))
    return MD.carrier_rows(d, labels)


def save_carrier_model(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Train the carrier forest, save model, metadata and importances under ``out``."""
    model, _scored, report = MD.train_carrier_model(MD.carrier_training_rows(_carrier_rows(spark, base)))
    report = report.persist()
    model.save(spark, os.path.join(out, "modelo"))
    meta = MD.model_metadata(MD.carrier_features(), report, modelo="floresta de classificação", arvores=200,
                             profundidade=15, semente=MD.SEED, alvo="transportadora_recomendada",
                             classes=model.carriers)
    write_json_report(spark.createDataFrame([(meta,)], "metadados string"), os.path.join(out, "metadados"))
    write_table(model.importances(), os.path.join(out, "importancias"))
    write_table(report, os.path.join(out, "relatorio"))
    report.unpersist()
    return spark.read.parquet(os.path.join(out, "relatorio"))


def carrier_model(spark: SparkSession, base: str) -> MD.CarrierModel:
    out = model_dir(spark, base, "transportadora_rf")
    if not _exists(spark, os.path.join(out, "relatorio", "_SUCCESS")):
        save_carrier_model(spark, base, out)
    return MD.CarrierModel.load(spark, os.path.join(out, "modelo"))


def train_carrier_model(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall and F1 of the carrier forest on test rows, plus accuracy."""
    carrier_model(spark, base)
    out = model_dir(spark, base, "transportadora_rf")
    return spark.read.parquet(os.path.join(out, "relatorio")).select("classe", "precisao", "revocacao", "f1",
                                                                     "suporte")


def carrier_model_validation(spark: SparkSession, base: str) -> DataFrame:
    return MD.validate_carrier_model(MD.carrier_training_rows(_carrier_rows(spark, base)))


def predict_carrier(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Recommended carrier and confidence of every delivery, with the ``keep`` columns."""
    return MD.predict_carrier(carrier_model(spark, base), _carrier_rows(spark, base), keep)


def selection_by_carrier(spark: SparkSession, base: str) -> DataFrame:
    return MD.selection_by_carrier(predict_carrier(spark, base, ("volume_ton", "tku")))


def selection_by_route(spark: SparkSession, base: str) -> DataFrame:
    return MD.selection_by_route(predict_carrier(spark, base, ("rota_municipio", "volume_ton", "tku")))


def knn_price(spark: SparkSession, base: str) -> DataFrame:
    """Per test delivery: mean tku of its five nearest training deliveries (standardised tons, km, month)."""
    from fretekit.operators.neighbors import knn_mean, standardise

    rows = MD.with_model_columns(MD.ml_split(tables.deliveries(spark, base)))
    train, test = standardise(rows.filter(F.col("conjunto") == MD.TRAIN), rows.filter(F.col("conjunto") == MD.TEST))
    return knn_mean(train, test)


def save_baseline_grid(spark: SparkSession, base: str, out: str) -> None:
    """Score all settings of the baseline regressors, and save the scores and the best one's model under ``out``."""
    from fretekit.operators import baselines as BL
    from fretekit.operators import trees, tuning

    work = run_folder(spark, "ajuste_baselines")
    rows, names = BL.model_rows(tables.deliveries(spark, base), with_test=False)
    BL.robust_scaled(rows, names).write.parquet(f"{work}/linhas")
    scaled = spark.read.parquet(f"{work}/linhas")
    cuts = trees.range_cuts(scaled, names)
    trees.with_ranges(scaled, cuts, ["linha", "fold", BL.TARGET]).write.parquet(f"{work}/faixas")
    ranged = spark.read.parquet(f"{work}/faixas")
    table = tuning.score_table(spark, tuning.search(scaled, ranged, names, work))
    best = table.orderBy(F.desc_nulls_last("cv_r2_media")).first().asDict()
    tuning.save_best(best, scaled, ranged, names, cuts, run := os.path.join(out, f"modelo-{os.path.basename(work)}"))
    write_json_report(spark.createDataFrame([(run,)], "modelo string"), os.path.join(out, "melhor"))
    write_table(table.coalesce(1), os.path.join(out, "resultados"))


def baseline_grid_budget(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated quality of every configured setting of forest, boosting, ridge and lasso.

    The search runs once per input; its scores, and the best setting's model fitted on all deliveries, are saved.
    """
    out = model_dir(spark, base, "ajuste_baselines")
    if not _exists(spark, os.path.join(out, "resultados", "_SUCCESS")):
        save_baseline_grid(spark, base, out)
    return spark.read.parquet(os.path.join(out, "resultados"))


def baseline_model_comparison(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Seven baseline regressors of tku ranked by test r2, with 5-fold scores; the JSON report is written.

    The report (scores, ranking and the best setting of each model in the grid search) goes to ``out``,
    by default a new folder of this run in the shared working folder.
    """
    from fretekit.operators import baselines as BL

    tuned = [r.asDict() for r in baseline_grid_budget(spark, base).filter("posicao = 1").collect()]
    table, report = BL.compare_baselines(tables.deliveries(spark, base), run_folder(spark, "baselines"), tuned)
    write_json_report(spark.createDataFrame([(report,)], "relatorio string"),
                      out or run_folder(spark, "comparacao_baselines"))
    return table
