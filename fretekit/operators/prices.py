"""Reference prices and descriptive statistics over the deliveries.

All of these are grouped aggregates: Spark aggregates partially on the map side,
so a key holding a large share of the rows costs no more than any other key.
Medians per group count values by range first, so no task holds a group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fretekit.functions.bands import UNKNOWN, band_continuous
from fretekit.operators.joins import join_nulls
from fretekit.operators.percentiles import exact_percentiles


def _count():
    return F.count(F.lit(1))


def with_delivery_cluster(d: DataFrame) -> DataFrame:
    """faixa = continuous band of the distance; cluster = meso pair | band, UNKNOWN without meso."""
    faixa = band_continuous(F.col("distancia_km"))
    return (d.withColumn("faixa", faixa)
            .withColumn("cluster", F.when(F.col("rota_mesoregiao").isNull(), F.lit(UNKNOWN))
                        .otherwise(F.concat_ws(" | ", "rota_mesoregiao", "faixa"))))


def _price_stats(d: DataFrame, key: str) -> DataFrame:
    return d.groupBy(key).agg(F.avg("tku").alias("preco_medio"),
                              F.stddev_samp("tku").alias("desvio"),
                              _count().alias("entregas"),
                              F.sum("volume_ton").alias("volume_total"))


def band_prices(d: DataFrame) -> DataFrame:
    """Mean ton-km price, volume and deliveries per continuous distance band."""
    return (with_delivery_cluster(d).groupBy("faixa")
            .agg(F.avg("tku").alias("preco_medio"), F.sum("volume_ton").alias("volume_total"),
                 _count().alias("entregas")))


def cluster_prices(d: DataFrame) -> DataFrame:
    """Mean, sample deviation, count and volume of tku per delivery cluster."""
    return _price_stats(with_delivery_cluster(d), "cluster")


def microregion_prices(dm: DataFrame) -> DataFrame:
    """Same statistics per origin micro-region (deliveries carrying ``microrregiao``)."""
    return _price_stats(dm, "microrregiao")


def meso_prices(d: DataFrame) -> DataFrame:
    """Mean tku and volume per meso-region pair; a missing pair forms its own group."""
    return d.groupBy("rota_mesoregiao").agg(F.avg("tku").alias("preco_medio"),
                                            F.sum("volume_ton").alias("volume_total"))


def micro_cluster_table(dm: DataFrame) -> DataFrame:
    """Every (micro-region, cluster) pair seen, with both groups' price statistics."""
    dc = with_delivery_cluster(dm)
    # One pass computes both groupings; the three outputs are small keyed tables.
    stats = (dc.groupingSets([["microrregiao"], ["cluster"], ["microrregiao", "cluster"]],
                             "microrregiao", "cluster")
             .agg(F.avg("tku").alias("m"), F.stddev_samp("tku").alias("s"), _count().alias("n"),
                  F.grouping_id().alias("g")))
    pairs = stats.filter("g = 0").select("microrregiao", "cluster")
    micro = stats.filter("g = 1").select("microrregiao", F.col("m").alias("micro_preco_medio"),
                                         F.col("s").alias("micro_desvio"),
                                         F.col("n").alias("micro_entregas"))
    clus = stats.filter("g = 2").select("cluster", F.col("m").alias("cluster_preco_medio"),
                                        F.col("s").alias("cluster_desvio"),
                                        F.col("n").alias("cluster_entregas"))
    return (pairs.join(micro, pairs.microrregiao.eqNullSafe(micro.microrregiao))
            .drop(micro.microrregiao)
            .join(clus, pairs.cluster.eqNullSafe(clus.cluster)).drop(clus.cluster)
            .select("microrregiao", "cluster", "micro_preco_medio", "micro_desvio",
                    "micro_entregas", "cluster_preco_medio", "cluster_desvio", "cluster_entregas"))


def route_metrics(d: DataFrame) -> DataFrame:
    """Per municipal route: totals, mean distance, mean price per ton and per ton-km."""
    return d.groupBy("rota_municipio").agg(
        F.sum("volume_ton").alias("volume_total"), F.sum("frete_brl").alias("frete_total"),
        F.avg("distancia_km").alias("distancia_media"),
        F.avg(F.try_divide("frete_brl", "volume_ton")).alias("preco_ton_medio"),
        F.avg("tku").alias("tku_medio"), _count().alias("entregas"))


def carrier_metrics(d: DataFrame) -> DataFrame:
    """Per carrier: totals, mean tku, distinct municipal routes served and deliveries."""
    return d.groupBy("transportadora").agg(
        F.sum("volume_ton").alias("volume_total"), F.sum("frete_brl").alias("frete_total"),
        F.avg("tku").alias("tku_medio"), F.count_distinct("rota_municipio").alias("rotas"),
        _count().alias("entregas"))


def month_label(date_col: str = "data_faturamento"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def group_medians(df: DataFrame, keys: list[str], value: str, name: str, width: float = 0.001) -> DataFrame:
    """Exact median of ``value`` per group, in memory that does not grow with the rows.

    Values are counted in ranges of ``width``.  Only the values of the ranges that hold a group's middle are
    looked at one by one.
    """
    known = df.select(*keys, F.col(value).alias("_v"), F.floor(F.col(value) / width).alias("_faixa")).filter("_v is not null")

    def placed(counted: DataFrame, order: str, first: str) -> DataFrame:
        """``_antes``: values of the group before each row; ``first``: where counting starts."""
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return counted.withColumn("_antes", F.expr(first) + F.coalesce(F.sum("_n").over(w), F.lit(0)))

    ranges = placed(known.groupBy(*keys, "_faixa").agg(F.count(F.lit(1)).alias("_n")), "_faixa", "0L")
    ranges = ranges.withColumn("_todas", F.sum("_n").over(Window.partitionBy(*keys)))
    holds_middle = "_antes <= floor(_todas / 2) and _antes + _n > floor((_todas - 1) / 2)"
    middle = ranges.filter(holds_middle).groupBy(*keys).agg(
        F.min("_faixa").alias("_de"), F.max("_faixa").alias("_ate"), F.min("_antes").alias("_inicio"), F.first("_todas").alias("_todas"))
    # two neighbouring ranges at most, but for empty ones between them
    near = join_nulls(known, middle, keys).filter("_faixa = _de or _faixa = _ate")
    values = placed(near.groupBy(*keys, "_v", "_inicio", "_todas").agg(F.count(F.lit(1)).alias("_n")), "_v", "_inicio")
    both = values.filter(holds_middle).groupBy(*keys).agg(((F.min("_v") + F.max("_v")) / 2).alias(name))
    return both


def monthly_microregion(dm: DataFrame) -> DataFrame:
    """Monthly statistics of preco_ref per micro-region, rounded half-up to 4 places."""
    keys = ["microrregiao", "mes"]
    medians = group_medians(dm.withColumn("mes", month_label()), keys, "preco_ref", "preco_mediana")
    g = join_nulls(monthly_means(dm), medians.withColumn("preco_mediana", round_half_up(F.col("preco_mediana"), 4)), keys, "left")
    return g.select(*keys, "preco_medio", "preco_mediana", "desvio", "entregas", "volume_total", "distancia_media")


def monthly_means(dm: DataFrame) -> DataFrame:
    """The monthly statistics that one aggregation gives, all but the median."""
    g = dm.groupBy("microrregiao", month_label().alias("mes")).agg(
        F.avg("preco_ref").alias("preco_medio"),
        F.stddev_samp("preco_ref").alias("desvio"), _count().alias("entregas"),
        F.sum("volume_ton").alias("volume_total"), F.avg("distancia_km").alias("distancia_media"))
    for c in ("preco_medio", "desvio", "volume_total", "distancia_media"):
        g = g.withColumn(c, round_half_up(F.col(c), 4))
    return g


def round_half_up(c, places: int):
    """Half-up rounding of the decimal value a double stands for.

    Rounding to 10 places first removes binary noise (0.24515 held as
    0.2451499999...) so that a true half rounds up, as it would on paper.
    """
    return F.round(F.round(c, 10), places)


def microregion_summary(dm: DataFrame) -> DataFrame:
    """Whole-history statistics of preco_ref per micro-region."""
    g = dm.groupBy("microrregiao").agg(
        _count().alias("entregas"), F.min(month_label()).alias("primeiro_mes"),
        F.max(month_label()).alias("ultimo_mes"), F.avg("preco_ref").alias("preco_medio"),
        F.stddev_samp("preco_ref").alias("desvio"),
        F.sum("volume_ton").alias("volume_total"), F.avg("distancia_km").alias("distancia_media"))
    g = join_nulls(g, group_medians(dm, ["microrregiao"], "preco_ref", "preco_mediana"), "microrregiao", "left")
    return g.select("microrregiao", "entregas", "primeiro_mes", "ultimo_mes", "preco_medio", "preco_mediana", "desvio",
                    "volume_total", "distancia_media")


def route_cost_stats(d: DataFrame) -> DataFrame:
    """Per micro-region route: volume, mean distance, mean preco_ref, freight, deliveries."""
    return (d.filter(F.col("rota_microregiao").isNotNull()).groupBy("rota_microregiao").agg(
        F.sum("volume_ton").alias("volume_total"), F.avg("distancia_km").alias("distancia_media"),
        F.avg("preco_ref").alias("preco_medio"), F.sum("frete_brl").alias("frete_total"),
        _count().alias("entregas")))


def weighted_mean(value, weight):
    """sum(value*weight)/sum(weight) over rows where value is known; null if the weights sum to 0."""
    v, w = F.col(value), F.col(weight)
    return F.try_divide(F.sum(v * w), F.sum(F.when(v.isNotNull(), w)))


def route_weighted_prices(d: DataFrame) -> DataFrame:
    """Volume-weighted supplied price per ton and preco_ref per municipal route."""
    out = d.groupBy("rota_municipio").agg(
        _count().alias("entregas"), F.sum("distancia_km").alias("distancia_total"),
        weighted_mean("preco_ton", "volume_ton").alias("preco_ton_ponderado"),
        weighted_mean("preco_ref", "volume_ton").alias("preco_tku_ponderado"))
    return out


def dataset_overview(dm: DataFrame) -> DataFrame:
    """One row: size, date span, mean tku, volume, distance, distinct routes, carriers, micro-regions."""
    return dm.agg(_count().alias("entregas"), F.min("data_faturamento").alias("data_min"),
                  F.max("data_faturamento").alias("data_max"), F.avg("tku").alias("tku_medio"),
                  F.sum("volume_ton").alias("volume_total"),
                  F.avg("distancia_km").alias("distancia_media"),
                  F.count_distinct("rota_municipio").alias("rotas"),
                  F.count_distinct("transportadora").alias("transportadoras"),
                  F.count_distinct("microrregiao").alias("microrregioes"))


def _quantiles(df: DataFrame, col: str, level: str) -> DataFrame:
    return exact_percentiles(df, {col: [0.5, 0.75, 0.9]}).withColumnRenamed(col, "q").select(F.lit(level).alias("nivel"), F.col("q")[0].alias("p50"),
                                       F.col("q")[1].alias("p75"), F.col("q")[2].alias("p90"))


def volume_quantiles(d: DataFrame, routes: DataFrame) -> DataFrame:
    """Exact linear p50/p75/p90 of tons per delivery and per municipal route."""
    return _quantiles(d, "volume_ton", "entrega").unionByName(
        _quantiles(routes, "volume_total", "rota"))


def cluster_route_count(d: DataFrame) -> DataFrame:
    """Distinct non-null micro-region routes and deliveries per delivery cluster."""
    return (with_delivery_cluster(d).groupBy("cluster")
            .agg(F.count_distinct("rota_microregiao").alias("rotas"), _count().alias("entregas")))


def microregion_list(dm: DataFrame) -> DataFrame:
    """Distinct delivery micro-regions in code-point order with their position."""
    distinct = dm.select("microrregiao").distinct()
    # One row per micro-region: a bounded dimension, so a global ordering window is cheap.
    return distinct.select(F.row_number().over(Window.orderBy("microrregiao")).alias("posicao"),
                           "microrregiao")


def latest_invoices(dm: DataFrame, n: int = 5) -> DataFrame:
    """The n most recent deliveries of each micro-region (date desc, then linha).

    The rank filter lets Spark keep only n rows per group before the shuffle
    (window group limit), so a dominant micro-region does not reach one task whole.
    """
    return latest_deliveries(dm, n).select("microrregiao", "posicao", "linha", "data_faturamento", "rota_microregiao",
                                           "volume_ton", "preco_ref")


def latest_deliveries(dm: DataFrame, n: int) -> DataFrame:
    """All columns of the n most recent deliveries of each micro-region, with ``posicao`` from 1."""
    w = Window.partitionBy("microrregiao").orderBy(F.desc("data_faturamento"), F.asc("linha"))
    return dm.withColumn("posicao", F.row_number().over(w)).filter(F.col("posicao") <= n)
