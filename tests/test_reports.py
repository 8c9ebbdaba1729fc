"""Written outputs and reports against small tables worked out by hand."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F
from fretekit.plans import  reports, tables
from tests.builders import deliveries
from tests.conftest import data_dir


def test_reduction_report_marks_routes(spark):
    d = deliveries(spark, [{"rota_municipio": r, "volume_ton": 200.0, "frete_brl": f} for r, f in [("A", 100.0), ("A", 100.0), (None, 400.0), ("B", 200.0)]])
    got = reports.reduction_rows(d.withColumn("microrregiao", F.lit("X"))).collect()
    assert [r.linha for r in got] == [2, 3, 0, 1]
    assert {r.rota_municipio: r.classe_temporal for r in got} == {"A": "NEUTRO (ANÁLISE NECESSÁRIA)", None: "DADOS INSUFICIENTES", "B": "DADOS INSUFICIENTES"}
    assert all(r.selecionada is not None for r in got)


def test_opportunity_job_keeps_every_delivery(spark):
    base = data_dir("odd")
    found = reports.opportunity_job(spark, base)
    assert found.count() == tables.deliveries(spark, base).count()
    assert found.where("selecionada is null or impacto_rota is null or rotulo_temporal is null").count() == 0


def test_group_medians_equal_sorted_middle(spark):
    import random
    import statistics

    from fretekit.operators.prices import group_medians

    rng = random.Random(3)
    rows = [(g, rng.choice([0.1, 0.25, rng.uniform(-2, 2)])) for g in ["a", "b", None] for _ in range(rng.randrange(50, 90))]
    rows += [("one", 3.5), ("two", 1.0), ("two", 900.0), ("none", None), ("same", 2.0), ("same", 2.0), ("same", 2.0)]
    got = {r.g: r.m for r in group_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "m").collect()}
    want = {g: statistics.median([v for h, v in rows if h == g and v is not None]) for g, v in rows if v is not None}
    assert got == pytest.approx(want)


def test_integrated_report_has_one_row_per_route(spark):
    # predictions made up for the test
    pred = spark.createDataFrame([("A", 2.0, 1.0, 50.0, 3.0, 10.0), ("A", 1.0, 1.0, 0.0, 5.0, 10.0), (None, 1.2, 1.0, 16.0, 1.0, 10.0)],
                                 "rota_municipio string, tku double, preco_previsto double, percentual double, volume_ton double, distancia_km double")
    metrics = spark.createDataFrame([("A", 2), (None, 1), ("B", 4)], "rota_municipio string, entregas long")
    best = spark.createDataFrame([("A", "x", 0.5), (None, "y", 0.1)], "rota_municipio string, transportadora string, score_final double")
    chosen = spark.createDataFrame([("A", "z", 0.9), ("B", "z", 0.8)], "rota_municipio string, transportadora_prevista string, confianca double")
    got = {r.rota_municipio: r for r in reports.integrated_rows(metrics, pred, best, chosen).collect()}
    assert len(got) == 3 and reports.integrated_rows(metrics, pred, best, chosen).count() == 3
    assert got["A"].economia_potencial == 30.0 and got["A"].entregas_acima_modelo == 1 and got["A"].transportadora_melhor_score == "x"
    assert got[None].economia_potencial == pytest.approx(2.0) and got[None].transportadora_prevista is None
    assert got["B"].preco_previsto_medio is None and got["B"].confianca == 0.8
