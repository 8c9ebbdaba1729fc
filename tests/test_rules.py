"""Labelled rules on small rows built here, including edge cases the tables lack."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fretekit.functions.bands import band_centre, band_continuous, band_integer
from fretekit.functions.labels import action
from fretekit.functions.parsing import parse_date, parse_number
from fretekit.operators.microregion import map_texts
from fretekit.operators.prices import round_half_up


def test_bands_integer_and_continuous(spark):
    rows = [(50.0,), (100.0,), (100.5,), (150.0,), (150.5,), (151.0,), (200.0,), (400.5,), (500.0,),
            (2000.0,), (2000.5,), (2500.0,)]
    df = spark.createDataFrame(rows, "d double").select(
        "d", band_integer(F.col("d")).alias("i"), band_continuous(F.col("d")).alias("c"))
    got = {r.d: (r.i, r.c) for r in df.collect()}
    assert got[50.0] == ("<= 100", "<= 100")
    assert got[100.5] == ("<= 100", "101 a 150")
    assert got[150.0] == ("101 a 150", "101 a 150")
    assert got[150.5] == ("<= 100", "151 a 200")
    assert got[151.0] == ("151 a 200", "151 a 200")
    assert got[400.5] == ("<= 100", "401 a 500")
    assert got[500.0] == ("401 a 500", "401 a 500")
    assert got[2000.5] == ("> 2000", "> 2000")
    assert got[2500.0] == ("> 2000", "> 2000")


def test_band_centre(spark):
    df = spark.createDataFrame([("<= 100",), ("> 2000",), ("101 a 150",), ("1501 a 2000",)], "f string")
    got = {r.f: r.c for r in df.select("f", band_centre(F.col("f")).alias("c")).collect()}
    assert got == {"<= 100": 100.0, "> 2000": 2500.0, "101 a 150": 125.5, "1501 a 2000": 1750.5}


def test_action_threshold(spark):
    df = spark.createDataFrame([(0.03,), (-0.03,), (0.01,), (None,)], "o double")
    got = [r.a for r in df.select(action(F.col("o"), 0.02).alias("a")).collect()]
    assert got == ["Redução", "Aumento", "Manter", "Manter"]


def test_parse_numbers_and_dates(spark):
    df = spark.createDataFrame([(" 1234,56", "31/02/2024"), ("1.234,56", "2024-13-01"), ("-", "00/00/0000"),
                                ("#DIV/0!", "01/02/2024"), ("150.5", "2024-02-29"), ("", None)],
                               "n string, d string")
    got = df.select(parse_number("n").alias("n"), parse_date("d").alias("d")).collect()
    assert [r.n for r in got] == [1234.56, None, None, None, 150.5, None]
    assert [r.d for r in got] == [None, None, None, dt.date(2024, 2, 1), dt.date(2024, 2, 29), None]


def test_round_half_up(spark):
    df = spark.createDataFrame([(0.24515,), (0.12344999,), (2.00005,)], "x double")
    assert [r.y for r in df.select(round_half_up(F.col("x"), 4).alias("y")).collect()] == [0.2452, 0.1234, 2.0001]


def test_microregion_first_rule_wins(spark):
    rules = spark.createDataFrame(
        [(1, "USINA MONLEVADE", "JOÃO MONLEVADE"), (2, "USINA", "ITABIRA"), (3, "NATION_1", "N1"),
         (4, "NATION_10", "N10"), (5, "SABARÁ", "SABARÁ")], "prioridade int, chave string, microrregiao string")
    texts = spark.createDataFrame([("USINA MONLEVADE-CONTAGEM",), ("USINA CENTRAL",), ("DEPOSITO NATION_10",),
                                   ("UNKNOWN_LOCATION",), ("SABARÁ",)], "texto string")
    got = {r.texto: r.microrregiao for r in map_texts(texts, rules).collect()}
    assert got["USINA MONLEVADE-CONTAGEM"] == "JOÃO MONLEVADE"
    assert got["USINA CENTRAL"] == "ITABIRA"
    assert got["DEPOSITO NATION_10"] == "N1"
    assert got["UNKNOWN_LOCATION"] == "UNKNOWN_LOCATION"
    # A decomposed accent does not match the composed key.
    assert got["SABARÁ"] == "SABARÁ"


@pytest.mark.parametrize("prices,expected", [([0.10, 0.12, 0.15, 0.20], 4)])
def test_cluster_selection_keeps_all_when_first_change_is_large(spark, prices, expected):
    from fretekit.operators.selection import ep_representative_routes

    routes = spark.createDataFrame(
        [("C", f"R{i}", p, 100.0, 100.0) for i, p in enumerate(prices)],
        "cluster string, rota_municipio string, indice double, distancia double, volume_total double")
    kept = [r for r in ep_representative_routes(routes).collect() if r.selecionada]
    assert len(kept) == expected
