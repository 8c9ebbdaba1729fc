"""End-to-end reports composed from the operators, and the jobs that write them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretekit.operators import opportunity as O
from fretekit.operators import routes as R
from fretekit.operators import selection as S
from fretekit.operators.joins import join_nulls, sized
from fretekit.plans import jobs, tables
from fretekit.sources.sinks import run_folder, write_table


def opportunity_report(dm: DataFrame, d: DataFrame) -> DataFrame:
    """Per delivery: least-of-four opportunity and impact, plus its route's selection and labels."""
    opp = O.opportunity_least4(dm)
    routes = R.route_aggregates(d)
    selected = S.ep_representative_routes(routes)
    pct = S.route_impact_pct(routes, selected).select(
        "rota_municipio", "selecionada", F.col("impacto").alias("impacto_rota"))
    temporal = S.volume_temporal_label(routes, selected).select(
        "rota_municipio", F.col("rotulo").alias("rotulo_temporal"))
    labels = join_nulls(pct, temporal, "rota_municipio")
    j = join_nulls(opp, sized(labels), "rota_municipio", "left")
    return j.select("linha", "rota_municipio", "transportadora", "microrregiao", "cluster", "volume_ton",
                    "distancia_km", "tku", "referencia", "oportunidade", "acao", "impacto", "selecionada",
                    "impacto_rota", "rotulo_temporal")


def opportunity_job(spark: SparkSession, base: str) -> DataFrame:
    """The opportunity job end to end: reference prices, opportunity, impact, selection, labels."""
    return opportunity_report(tables.deliveries_with_microregion(spark, base), tables.deliveries(spark, base))


def write_opportunity_job(spark: SparkSession, base: str, out: str) -> str:
    """Write the opportunity report and its action counts under ``out``."""
    report = opportunity_job(spark, base)
    write_table(report, os.path.join(out, "oportunidades"))
    write_table(O.action_counts(spark.read.parquet(os.path.join(out, "oportunidades"))),
                os.path.join(out, "contagem_acoes"))
    return out


def reduction_report(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery: cluster-first opportunity, its route's representative flag and temporal class, suggested price.

    Sorted for display by opportunity (largest first), then ``linha``.
    """
    return reduction_rows(tables.deliveries_with_microregion(spark, base))


def reduction_rows(dm: DataFrame) -> DataFrame:
    opp = O.opportunity_cluster_first(dm, keep=("rota_municipio", "transportadora", "volume_ton"))
    selected = S.ep_representative_routes(R.route_aggregates(dm)).select("rota_municipio", "selecionada")
    temporal = R.route_temporal_class(dm).select("rota_municipio", F.col("classe").alias("classe_temporal"))
    j = join_nulls(opp, sized(join_nulls(selected, temporal, "rota_municipio")), "rota_municipio", "left")
    return (j.select("linha", "rota_municipio", "transportadora", "cluster", "microrregiao", "volume_ton", "preco",
                     "referencia", "oportunidade", "impacto", "acao", "preco_sugerido", "selecionada",
                     "classe_temporal")
            .orderBy(F.desc("oportunidade"), F.asc("linha")))


def route_cost_by_period_job(spark: SparkSession, base: str) -> DataFrame:
    """Gold job run into a fresh folder; returns the table read back from its partitions."""
    out = os.path.join(run_folder(spark, "custo-rotas"), "custo_rotas")
    jobs.gold_route_cost_job(spark, base, out)
    return _period_first(spark.read.parquet(out))


def _period_first(t: DataFrame) -> DataFrame:
    """Partition columns come last when read back; put ``periodo`` first again."""
    return t.select("periodo", *[c for c in t.columns if c != "periodo"])


def medallion_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bronze, silver and gold written into a fresh folder; returns the gold table."""
    paths = jobs.medallion_refresh(spark, base, run_folder(spark, "medalhao"))
    return _period_first(spark.read.parquet(paths["gold"]))


def integrated_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per municipal route: metrics, model price and savings, carrier choice."""
    from fretekit.operators import carriers as C
    from fretekit.operators import models as MD
    from fretekit.operators import prices as P
    from fretekit.plans import models as PM

    d = tables.deliveries(spark, base)
    pred = MD.predict_price(PM.price_model(spark, base), d, MD.REPORT_COLUMNS)
    best = C.best_carrier_per_route(d, C.carrier_scorecard(d))
    return integrated_rows(P.route_metrics(d), pred, best, PM.selection_by_route(spark, base))


def integrated_rows(metrics: DataFrame, pred: DataFrame, best: DataFrame, chosen: DataFrame) -> DataFrame:
    """Route metrics with model prices, the best-scored carrier and the carrier model's choice.

    Delivery-level predictions are reduced to one row per route before any join,
    so joining them to route metrics cannot multiply rows.
    """
    saving = F.when(F.col("percentual") > 10, (F.col("tku") - F.col("preco_previsto")) * F.col("volume_ton")
                    * F.col("distancia_km"))
    model_side = pred.groupBy("rota_municipio").agg(
        F.avg("preco_previsto").alias("preco_previsto_medio"),
        F.coalesce(F.sum(saving), F.lit(0.0)).alias("economia_potencial"),
        F.count_if(F.col("percentual") > 10).alias("entregas_acima_modelo"))
    best = best.select(
        "rota_municipio", F.col("transportadora").alias("transportadora_melhor_score"), "score_final")
    chosen = chosen.select("rota_municipio", "transportadora_prevista", "confianca")
    out = metrics
    for side in (model_side, best, chosen):
        out = join_nulls(out, side, "rota_municipio", "left")
    return out
