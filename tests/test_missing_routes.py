"""Deliveries without a municipal route form a route of their own, and labels follow hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from fretekit.operators import routes as R
from fretekit.operators import selection as S

ROUTE = "cluster string, rota_municipio string, mesoregiao string, faixa string, volume_total double, frete_total double, distancia double, entregas bigint, indice double"


def routes(spark, rows):
    """Routes of 1 km from (cluster, name, volume, index)."""
    return spark.createDataFrame([(c, n, "M", "F", float(v), 1.0, 1.0, 1, float(i)) for c, n, v, i in rows], ROUTE)


def test_leave_one_out_holds_the_missing_route(spark):
    found = R.ep_leave_one_out(routes(spark, [("C", None, 1, 3), ("C", "a", 1, 1), ("C", "b", 1, 2)])).collect()
    got = {r.rota_municipio: (r.ep, r.ep_sem) for r in found}
    assert got == {None: (1.0, 0.5), "a": (1.0, 0.5), "b": (1.0, 1.0)}


def test_missing_name_is_removed_last_among_equals():
    import numpy as np

    keep = S.select_routes(np.array([None, "b", "a"], object), np.array([1.0, 1.0, 5.0]), np.array([1e-9, 1e-9, 1e-9]), epsilon=0)
    assert keep.tolist().count(True) >= 1 and keep[0] >= keep[1]


def test_tercile_labels(spark):
    # mean 0; differences 1, 2, 3, 4 have their 33rd and 67th percentile at 1.99 and 3.01
    named = [("C", f"r{k}", 1, k) for k in (1, 2, 3, 4)] + [("C", "low", 1, -10), ("C", "out", 1, 9), ("D", "alone", 50, 1), ("C", "big", 1000, 1.5)]
    table = routes(spark, named)
    chosen = table.select("cluster", "rota_municipio", "indice", (F.col("rota_municipio") != "out").alias("selecionada"), F.lit(0.0).alias("media_cluster"))
    got = {r.rota_municipio: r.impacto for r in S.route_impact_terciles(table, chosen.where("rota_municipio <> 'big'")).collect()}
    assert got == {"r1": "BAIXO", "r2": "MÉDIO", "r3": "MÉDIO", "r4": "ALTO", "low": "OK", "out": "NÃO APLICÁVEL", "alone": "AMOSTRAGEM INSUFICIENTE"}


def test_percentage_and_volume_labels(spark):
    table = routes(spark, [("C", "a", 6000, 105), ("C", "b", 100, 120), ("C", "c", 100, 130), ("C", "d", 20000, 105), ("C", "e", 100, 90), ("D", "f", 100, 1)])
    chosen = table.select("cluster", "rota_municipio", "indice", (F.col("rota_municipio") != "e").alias("selecionada"), F.lit(100.0).alias("media_cluster"))
    got = {r.rota_municipio: r.impacto for r in S.route_impact_pct(table, chosen).collect()}
    assert got == {"a": "MÉDIO", "b": "MÉDIO", "c": "ALTO", "d": "ALTO", "e": "NÃO APLICÁVEL", "f": "AMOSTRAGEM INSUFICIENTE"}
    got = {r.rota_municipio: r.rotulo for r in S.volume_temporal_label(table, chosen).collect()}
    assert got == {"a": "NEUTRO (ANÁLISE NECESSÁRIA)", "b": "EM REDUÇÃO (MONITORAR)", "c": "EM REDUÇÃO (MONITORAR)", "d": "ALTO (SUGERIR AÇÃO)", "e": "-", "f": "-"}
