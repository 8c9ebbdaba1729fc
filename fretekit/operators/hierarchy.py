"""Plant / micro route / municipal route hierarchy of freight cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretekit.functions.labels import action
from fretekit.operators.joins import join_small


def with_levels(d: DataFrame) -> DataFrame:
    """nivel_1 plant group, nivel_2 micro route (else municipal), nivel_3 municipal (else micro)."""
    c = F.col("centro_origem")
    n1 = F.when(c.contains("USINA"), "Usina").when(c.contains("ITABIRA"), "ITABIRA").otherwise(c)
    return (d.withColumn("nivel_1", n1)
            .withColumn("nivel_2", F.coalesce("rota_microregiao", "rota_municipio"))
            .withColumn("nivel_3", F.coalesce("rota_municipio", "rota_microregiao")))


def hierarchy_rollup(d: DataFrame) -> DataFrame:
    """Totals at the three levels of the hierarchy in one rollup pass (no grand total)."""
    h = with_levels(d)
    g = (h.rollup("nivel_1", "nivel_2", "nivel_3")
         .agg(F.sum("volume_ton").alias("volume_total"), F.sum("frete_brl").alias("custo_total"),
              F.avg("distancia_km").alias("distancia_media"), F.count(F.lit(1)).alias("entregas"),
              F.grouping_id().alias("_g")))
    nivel = F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).when(F.col("_g") == 3, 1)
    return (g.filter(F.col("_g") != 7)
            .select(nivel.cast("int").alias("nivel"), "nivel_1", "nivel_2", "nivel_3", "volume_total",
                    "custo_total", "distancia_media", "entregas"))


def hierarchical_opportunity(dm: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Level-3 groups with their cost per ton-km against the origin micro-region mean tku.

    One row per (nivel_1, nivel_2, nivel_3, microrregiao) seen; the figures are
    those of the level-3 group, so a group with two origins appears once per origin.
    """
    h = with_levels(dm)
    keys = ["nivel_1", "nivel_2", "nivel_3"]
    g = h.groupBy(*keys).agg(F.sum("volume_ton").alias("volume_total"),
                             F.sum("frete_brl").alias("custo_total"),
                             F.avg("distancia_km").alias("distancia_media"))
    pairs = h.select(*keys, "microrregiao").distinct()
    micro = dm.groupBy("microrregiao").agg(F.avg("tku").alias("preco_micro"))
    j = pairs.join(g, [pairs[k].eqNullSafe(g[k]) for k in keys]).select(
        *[pairs[k] for k in keys], "microrregiao", "volume_total", "custo_total", "distancia_media")
    j = join_small(j, micro, "microrregiao", "left")
    price = F.when(F.col("volume_total") <= 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("custo_total"), F.col("volume_total") * F.col("distancia_media")))
    opp = F.when(F.col("preco_micro").isNull(), F.lit(0.0)).otherwise(price - F.col("preco_micro"))
    return j.select(*keys, "microrregiao", "volume_total", "custo_total", "distancia_media",
                    price.alias("preco_ton_km"), "preco_micro", opp.alias("oportunidade"),
                    action(opp, threshold).alias("acao"))
