"""Route-level analytics: one row per municipal route and per cluster of routes.

Facts are first reduced to routes with a grouped aggregate (map-side partial
aggregation, so a dominant route costs nothing extra).  Everything after that
works on the route table, whose size follows the route network, not the number
of deliveries.  Where a result needs a position or a running sum inside a
cluster, it is computed with windows over the route table, never with pairs of
routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fretekit.functions.bands import UNKNOWN, band_centre, band_integer
from fretekit.functions.labels import LEVELS
from fretekit.operators.joins import join_nulls


def _count():
    return F.count(F.lit(1))
ROUTE_COLUMNS = ("rota_municipio", "mesoregiao", "faixa", "cluster", "volume_total",
                 "frete_total", "entregas", "distancia", "indice")


def route_aggregates(d: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per municipal route: totals, first delivery's distance and meso pair, band, cluster, index.

    The first delivery is the one with the smallest ``linha``; ``min_by`` picks it
    inside the aggregate, so no sort of the deliveries is needed.  ``by`` adds
    leading keys (such as a period tag) so several route tables come from one pass.
    """
    first = F.min_by(F.struct(F.col("distancia_km").alias("d"), F.col("rota_mesoregiao").alias("m")),
                     F.col("linha"))
    g = d.groupBy(*by, "rota_municipio").agg(
        F.sum("volume_ton").alias("volume_total"), F.sum("frete_brl").alias("frete_total"),
        _count().alias("entregas"), first.alias("_first"))
    return (g.withColumn("distancia", F.col("_first.d"))
            .withColumn("mesoregiao", F.coalesce(F.col("_first.m"), F.lit(UNKNOWN)))
            .withColumn("faixa", band_integer(F.col("distancia")))
            .withColumn("cluster", F.concat_ws(" | ", "mesoregiao", "faixa"))
            .withColumn("indice", F.try_divide(F.col("frete_total"),
                                               F.col("volume_total") * F.col("distancia")))
            .select(*by, *ROUTE_COLUMNS))


def _excess(p, mean, w):
    return F.when(p > mean, (p - mean) * w).otherwise(F.lit(0.0))


def ep_total(routes: DataFrame) -> DataFrame:
    """Per cluster: routes, plain mean index and excess price above that mean."""
    w = Window.partitionBy("cluster")
    r = routes.withColumn("_m", F.avg("indice").over(w))
    return r.groupBy("cluster").agg(
        _count().alias("rotas"), F.first("_m").alias("media"),
        F.coalesce(F.sum(_excess(F.col("indice"), F.col("_m"),
                                 F.col("distancia") * F.col("volume_total"))), F.lit(0.0)).alias("ep"))


def ep_leave_one_out(routes: DataFrame) -> DataFrame:
    """For each route of a multi-route cluster: EP of the cluster, EP without it, relative change.

    Without route r the mean becomes m_r = (sum p - p_r)/(n - 1).  The sums of
    w and p*w over routes priced above m_r come from one running sum over the
    cluster's prices merged with the m_r thresholds, sorted descending; r's own
    term is then taken out.  Cost: one sort per cluster, no pairs of routes.
    """
    cw = Window.partitionBy("cluster")
    base = (routes.select("cluster", "rota_municipio", F.col("indice").alias("p"),
                          (F.col("distancia") * F.col("volume_total")).alias("w"))
            .withColumn("n", F.count(F.lit(1)).over(cw))
            .filter(F.col("n") >= 2)
            .withColumn("sp", F.sum("p").over(cw))
            .withColumn("m_all", F.col("sp") / F.col("n"))
            .withColumn("m_r", (F.col("sp") - F.col("p")) / (F.col("n") - 1)))
    points = base.select("cluster", F.col("p").alias("v"), F.lit(1).alias("kind"),
                         "w", (F.col("p") * F.col("w")).alias("pw"),
                         F.lit(None).cast("string").alias("rota_municipio"))
    queries = base.select("cluster", F.col("m_r").alias("v"), F.lit(0).alias("kind"),
                          F.lit(0.0).alias("w"), F.lit(0.0).alias("pw"), "rota_municipio")
    # Descending value; at equal value the threshold comes first, so it sums strictly greater prices.
    run = Window.partitionBy("cluster").orderBy(F.desc("v"), F.asc("kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sums = (points.unionByName(queries)
            .withColumn("B", F.sum("w").over(run)).withColumn("A", F.sum("pw").over(run))
            .filter(F.col("kind") == 0).select("cluster", "rota_municipio", "A", "B"))
    ep_all = (base.groupBy("cluster").agg(F.sum(_excess(F.col("p"), F.col("m_all"), F.col("w")))
                                          .alias("ep")))
    j = join_nulls(base, sums, ["cluster", "rota_municipio"]).join(ep_all, "cluster")
    own = F.col("p") > F.col("m_r")
    a = F.col("A") - F.when(own, F.col("p") * F.col("w")).otherwise(0.0)
    b = F.col("B") - F.when(own, F.col("w")).otherwise(0.0)
    ep_sem = F.greatest(a - F.col("m_r") * b, F.lit(0.0))
    return j.select("cluster", "rota_municipio", "ep", ep_sem.alias("ep_sem"),
                    F.when(F.col("ep") == 0, None)
                    .otherwise((F.col("ep") - ep_sem) / F.col("ep")).alias("variacao"))


def cluster_arrays(routes: DataFrame) -> DataFrame:
    """Per cluster: aligned lists of route, index, distance and volume, by index then route."""
    items = F.array_sort(F.collect_list(F.struct(
        F.col("indice").isNull().alias("a"), F.col("indice").alias("b"),
        F.col("rota_municipio").alias("c"), F.col("distancia").alias("d"),
        F.col("volume_total").alias("e"))))
    g = routes.groupBy("cluster").agg(items.alias("_l"))
    return g.select("cluster", F.col("_l.c").alias("rotas"), F.col("_l.b").alias("indices"),
                    F.col("_l.d").alias("distancias"), F.col("_l.e").alias("volumes"))


def volume_share_selection(routes: DataFrame, share: float = 16.0) -> DataFrame:
    """Keep routes with at least 1/share of the largest route volume of their meso pair."""
    lim = F.max("volume_total").over(Window.partitionBy("mesoregiao")) / share
    r = routes.withColumn("limite", lim)
    return r.select("mesoregiao", "rota_municipio", "volume_total", "limite",
                    (F.col("volume_total") >= F.col("limite")).alias("selecionada"))


def route_zscore_report(routes: DataFrame) -> DataFrame:
    """Per-delivery route index, volume-weighted cluster mean, z-score, share and impact."""
    r = routes.withColumn("indice_z", F.try_divide(
        F.col("frete_total"), F.col("volume_total") * F.col("entregas") * F.col("distancia")))
    stats = r.groupBy("cluster").agg(
        F.try_divide(F.sum(F.col("indice_z") * F.col("volume_total")),
                     F.sum("volume_total")).alias("media_w"),
        F.stddev_samp("indice_z").alias("_sd"), F.sum("volume_total").alias("_vol"))
    r = (r.join(stats, "cluster")
         .withColumn("indice_relativo", F.try_divide(F.col("indice_z") - F.col("media_w"), F.col("media_w")))
         .withColumn("zscore", F.try_divide(F.col("indice_z") - F.col("media_w"), F.col("_sd")))
         .withColumn("participacao", F.try_divide(F.col("volume_total"), F.col("_vol"))))
    q = r.groupBy("cluster").agg(
        F.percentile("zscore", F.array(F.lit(0.7), F.lit(0.9))).alias("_z"),
        F.percentile("participacao", F.array(F.lit(0.5), F.lit(0.75))).alias("_v"))
    r = r.join(q, "cluster")
    z, s = F.col("zscore"), F.col("participacao")
    imp = (F.when((z >= F.col("_z")[1]) & (s >= F.col("_v")[1]), LEVELS[2])
           .when((z >= F.col("_z")[0]) & (s >= F.col("_v")[0]), LEVELS[1])
           .otherwise(LEVELS[0]))
    return r.select("cluster", "rota_municipio", "entregas", "volume_total", "indice_z", "media_w",
                    "indice_relativo", "zscore", "participacao", imp.alias("impacto"))


def route_report_order(routes: DataFrame) -> DataFrame:
    """Display order: meso pairs by route count (desc, then name), band centre, route.

    The position is the routes of all earlier meso pairs plus the rank inside the
    meso pair, so only the small per-meso table needs a global order.
    """
    meso = routes.groupBy("mesoregiao").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.desc("_n"), F.asc("mesoregiao"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    meso = meso.select("mesoregiao", F.row_number().over(order).alias("rank_meso"),
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    r = routes.withColumn("centro", band_centre(F.col("faixa"))).join(meso, "mesoregiao")
    inner = Window.partitionBy("mesoregiao").orderBy("centro", F.asc_nulls_last("rota_municipio"))
    pos = (F.col("_offset") + F.row_number().over(inner)).cast("bigint")
    return r.select(pos.alias("posicao"), "rota_municipio", "mesoregiao", "faixa",
                    F.col("rank_meso").cast("int").alias("rank_meso"), "centro")


def top_n_per_cluster(routes: DataFrame, n: int = 3) -> DataFrame:
    """The n largest routes by volume per cluster (ties by route name)."""
    w = Window.partitionBy("cluster").orderBy(F.desc("volume_total"), F.asc("rota_municipio"))
    return (routes.withColumn("posicao", F.row_number().over(w)).filter(F.col("posicao") <= n)
            .select("cluster", "posicao", "rota_municipio", "volume_total"))


def positions_in_group(d: DataFrame, group: str, day: str = "data_faturamento",
                       tie: str = "linha", name: str = "x") -> DataFrame:
    """0-based position of each row inside its group, ordered by (day, tie).

    Two levels keep every sort small: the rows per (group, day) are counted and
    turned into day offsets with a window over that per-day table, and each row is
    ranked only among the rows of its own group and day.  A group that holds a
    large share of the rows is thus spread over its days.
    """
    per_day = d.groupBy(group, day).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(group).orderBy(F.asc_nulls_last(day))
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_day.select(F.col(group).alias("_g"), F.col(day).alias("_d"),
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    # Null-safe keys: a delivery without route text or date still has a position.
    on = d[group].eqNullSafe(F.col("_g")) & d[day].eqNullSafe(F.col("_d"))
    within = Window.partitionBy(group, day).orderBy(tie)
    return (d.join(offsets, on).drop("_g", "_d")
            .withColumn(name, F.col("_off") + F.row_number().over(within) - 1).drop("_off"))


def route_temporal_class(d: DataFrame) -> DataFrame:
    """Classify each municipal route's tku history: falling, high recent price, neutral, too little data."""
    x = positions_in_group(d, "rota_municipio")
    g = x.groupBy("rota_municipio").agg(
        _count().alias("entregas"), F.regr_slope("tku", F.col("x").cast("double")).alias("_slope"),
        F.max_by("tku", "x").alias("ultimo"), F.avg("tku").alias("media"),
        F.min("tku").alias("minimo"))
    slope = F.when(F.col("entregas") >= 2, F.col("_slope"))
    classe = (F.when(F.col("entregas") < 2, "DADOS INSUFICIENTES")
              .when(slope < 0, "EM REDUÇÃO (MONITORAR)")
              .when((F.col("ultimo") > 1.2 * F.col("media")) & (F.col("ultimo") > 1.3 * F.col("minimo")),
                    "ALTO (SUGERIR AÇÃO)")
              .otherwise("NEUTRO (ANÁLISE NECESSÁRIA)"))
    return g.select("rota_municipio", "entregas", slope.alias("inclinacao"), "ultimo", "media",
                    "minimo", classe.alias("classe"))
