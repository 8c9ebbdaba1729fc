"""Model queries: the split, few-tree models, and the reports built on predictions."""

import datetime
import random
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from fretekit.operators import models as M
from fretekit.plans import models as model_queries
from fretekit.plans import tables
from tests.builders import deliveries
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sample(spark):
    """Deliveries whose price depends on the distance; some have no carrier."""
    rng = random.Random(1)
    rows = []
    for k in range(400):
        km, tons = rng.choice([50.0, 400.0, 1500.0]), rng.uniform(5, 60)
        price = 0.1 + 20 / km
        rows.append({"volume_ton": tons, "distancia_km": km, "frete_brl": price * km * tons * rng.uniform(0.97, 1.03), "fatura": f"F{k}",
                     "transportadora": None if k % 10 == 0 else f"T{[50.0, 400.0, 1500.0].index(km)}", "rota_municipio": f"R{k % 7}",
                     "data_faturamento": datetime.date(2024, 1 + k % 12, 1 + k % 28)})
    return deliveries(spark, rows).cache()


def test_split_follows_own_values_only(spark):
    d = tables.deliveries(spark, data_dir("sf0.01")).cache()
    whole = {r.linha: r.conjunto for r in M.ml_split(d).collect()}
    part = {r.linha: r.conjunto for r in M.ml_split(d.where("linha % 3 = 0").withColumn("linha", F.col("linha") + 5)).collect()}
    assert part == {k + 5: v for k, v in whole.items() if k % 3 == 0}
    assert abs(sum(v == "teste" for v in whole.values()) / len(whole) - 0.2) < 0.01
    shares = M.ml_split(d).groupBy("rota_municipio").agg(F.count("*").alias("n"), F.avg((F.col("conjunto") == "teste").cast("int")).alias("s"))
    assert shares.where("n >= 100 and abs(s - 0.2) > 0.1").count() == 0


def test_price_model_and_its_reports(spark, sample):
    model, _, metrics = M.train_price_model(sample, num_trees=10, max_depth=6)
    by_set = {r.conjunto: r for r in metrics.collect()}
    assert set(by_set) == {"treino", "teste"} and sum(r.linhas for r in by_set.values()) == 400
    assert by_set["teste"].r2 > 0.8 and all(r.rmse >= r.mae for r in by_set.values())
    assert abs(sum(r.importancia for r in M.importances(model, M.price_features()).collect()) - 1) < 1e-9
    scored = M.predict_price(model, sample).collect()
    assert len(scored) == 400
    for r in scored:
        assert r.diferenca == pytest.approx(r.tku - r.preco_previsto) and r.percentual == pytest.approx(100 * r.diferenca / r.tku)


def test_price_forest_learns_from_combinations(spark, monkeypatch):
    """Deliveries that agree in all inputs count by their number, so repeating all of them changes nothing."""
    monkeypatch.setattr(M, "FIT_ROWS", 1)
    rng = random.Random(2)
    rows = [{"volume_ton": v, "distancia_km": km, "frete_brl": (5 + km / 10) * v * rng.uniform(0.8, 1.2)}
            for v in (5.0, 10.0, 20.0, 40.0) for km in (50.0, 400.0, 1500.0) for _ in range(5)]
    asked = M.with_model_columns(deliveries(spark, rows))
    once, often = ({r.linha: r.preco_previsto for r in M.quoted(M.fit_price(M.with_model_columns(deliveries(spark, rows * n)), 5, 5), asked).collect()}
                   for n in (1, 7))
    assert len(once) == 60 and len(set(once.values())) > 3 and once == pytest.approx(often)
    # only the road's categories may be split in any order, not tons and distances
    assert "feature 0 in" not in (trees := M.fit_price(asked, 5, 5).stages[-1].toDebugString) and "feature 1 in" not in trees


def test_overprice_reports_on_given_predictions(spark):
    d = deliveries(spark, [{"rota_municipio": r, "transportadora": t, "volume_ton": v, "distancia_km": 10.0, "frete_brl": 10 * v * p}
                           for r, t, v, p in [("A", "x", 1.0, 2.0), ("A", "y", 3.0, 2.0), ("B", "x", 1.0, 4.0), ("B", "x", 1.0, 1.05)]])
    pred = d.select("linha", "tku", F.lit(1.0).alias("preco_previsto"), (F.col("tku") - 1).alias("diferenca"), (100 * (F.col("tku") - 1) / F.col("tku")).alias("percentual"),
                    *M.REPORT_COLUMNS)
    over = M.overpriced(pred)
    assert [(r.posicao, r.linha) for r in M.overprice_opportunities(over).orderBy("posicao").collect()] == [(1, 2), (2, 0), (3, 1)]
    saved = M.prediction_savings(over).first()
    assert (saved.entregas, saved.economia_brl, saved.volume_total) == (3, pytest.approx(10 + 30 + 30), 5.0)
    top = [(r.dimensao, r.posicao, r.valor, r.entregas) for r in M.top_overpriced(over).orderBy("dimensao", "posicao").collect()]
    assert top == [("rota", 1, "B", 1), ("rota", 2, "A", 2), ("transportadora", 1, "x", 2), ("transportadora", 2, "y", 1)]
    best = [(r.posicao, r.rota_municipio, round(r.economia_total, 6), r.transportadora) for r in M.top_savings_routes(over).collect()]
    assert best == [(1, "A", 40.0, "y"), (2, "B", 30.0, "x")]


def test_saved_price_model_predicts_as_before(spark, sample, tmp_path):
    model = M.train_price_model(sample, num_trees=5, max_depth=5)[0]
    model.write().overwrite().save(str(tmp_path / "m"))
    before, after = ({r.linha: r.preco_previsto for r in M.predict_price(m, sample).collect()}
                     for m in (model, PipelineModel.load(str(tmp_path / "m"))))
    assert len(before) == 400 and before == after and len(set(before.values())) > 1


def test_price_model_is_trained_once_per_input(spark, monkeypatch):
    base, fits = data_dir("sf0.001"), []
    train = M.train_price_model
    monkeypatch.setattr(M, "train_price_model", lambda d: fits.append(1) or train(d, num_trees=3, max_depth=4))
    monkeypatch.setattr(model_queries, "MODEL_VERSION", "few trees")
    first, second = ({r.linha: r.preco_previsto for r in model_queries.predict_price(spark, base).collect()} for _ in range(2))
    assert first == second and len(fits) == 1
