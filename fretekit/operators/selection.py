"""Representative-route selection by excess price, and the labels built on it.

Excess price of a set S of routes: with m the plain mean of their index p,
EP(S) = sum over p > m of (p - m) * km * tons.  Selection removes, one route at a
time, the route whose removal changes EP the least, until every removal would
change it by at least 1 %.  Each step depends on the previous one, so the loop
runs per cluster in a grouped pandas function.  Clusters are groups of *routes*
(one row per route, not per delivery), and each step evaluates all candidates
at once from sorted prefix sums: O(n log n) per step instead of O(n^2).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fretekit.operators.joins import attach_row, join_nulls
from fretekit.functions.labels import (LEVELS, NOT_APPLICABLE, OK, TOO_FEW_SAMPLES,
                                       TOO_LITTLE_DATA, level_label, volume_boost)

# The grouped functions below run in Python workers; shipping this module's code
# with them means the workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative EP change below which a route is considered redundant.
MIN_VARIATION = 0.01
# EP under this value counts as zero in the per-route selection.
EP_EPSILON = 1e-9


def excess_price(p: np.ndarray, w: np.ndarray) -> float:
    """EP of one set: sum of (p - mean) * w over elements priced above the mean."""
    if len(p) == 0:
        return 0.0
    m = p.mean()
    above = p > m
    return float(((p[above] - m) * w[above]).sum())


def leave_one_out(p: np.ndarray, w: np.ndarray) -> tuple[float, np.ndarray]:
    """EP of the set and EP without each element, for all elements at once.

    ``p`` must be sorted ascending.  Without element k the mean is
    m_k = (sum p - p_k)/(n - 1); suffix sums of w and p*w above m_k, minus k's own
    term when it lies above, give EP_k = A_k - m_k * B_k.
    """
    n = len(p)
    total = p.sum()
    sw = np.concatenate([np.cumsum(w[::-1])[::-1], [0.0]])
    spw = np.concatenate([np.cumsum((p * w)[::-1])[::-1], [0.0]])
    m = total / n
    i = np.searchsorted(p, m, side="right")
    ep = spw[i] - m * sw[i]
    mk = (total - p) / (n - 1)
    idx = np.searchsorted(p, mk, side="right")
    a = spw[idx]
    b = sw[idx]
    own = np.arange(n) >= idx
    a = a - np.where(own, p * w, 0.0)
    b = b - np.where(own, w, 0.0)
    return float(ep), np.maximum(a - mk * b, 0.0)


def select_routes(names: np.ndarray, p: np.ndarray, w: np.ndarray,
                  min_variation: float = MIN_VARIATION, epsilon: float = EP_EPSILON) -> np.ndarray:
    """Boolean mask of the routes kept by greedy EP removal (ties: v to 12 places, then name, a missing one last)."""
    missing = np.array([n is None for n in names], dtype=bool)
    rank = np.argsort(np.lexsort((np.where(missing, "", names).astype(str), missing)))
    order = np.lexsort((rank, p))
    rank_s, p_s, w_s = rank[order], p[order], w[order]
    alive = np.arange(len(p_s))
    while len(alive) > 1:
        ep, ep_k = leave_one_out(p_s[alive], w_s[alive])
        if abs(ep) < epsilon:
            break
        v = (ep - ep_k) / ep
        pick = np.lexsort((rank_s[alive], np.round(v, 12)))[0]
        if v[pick] >= min_variation:
            break
        alive = np.delete(alive, pick)
    keep = np.zeros(len(p_s), dtype=bool)
    keep[alive] = True
    out = np.zeros(len(p_s), dtype=bool)
    out[order] = keep
    return out


def _select_many(names: pd.Series, p: pd.Series, w: pd.Series) -> pd.Series:
    """Selection masks for a batch of clusters (one cluster's aligned arrays per element)."""
    return pd.Series([select_routes(np.asarray(a, dtype=object), np.asarray(b, dtype=float),
                                    np.asarray(c, dtype=float)).tolist()
                      for a, b, c in zip(names, p, w)])


def ep_representative_routes(routes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per route: kept by the cluster's EP selection, and the mean index of the kept routes.

    Each cluster's routes are gathered into aligned arrays (one row per cluster,
    its size set by the route network, not by the number of deliveries) and a
    vectorised pandas function selects over a whole Arrow batch of clusters at a
    time.  ``by`` adds leading keys (such as a period tag).
    """
    from pyspark.sql.functions import pandas_udf

    select = pandas_udf(_select_many, "array<boolean>")
    items = F.collect_list(F.struct(F.col("rota_municipio").alias("r"), F.col("indice").alias("p"),
                                    (F.col("distancia") * F.col("volume_total")).alias("w")))
    g = routes.groupBy(*by, "cluster").agg(items.alias("_l"))
    g = g.withColumn("_s", select(F.col("_l.r"), F.col("_l.p"), F.col("_l.w")))
    kept_sum = F.aggregate(F.zip_with("_l", "_s", lambda x, k: F.when(k, x["p"]).otherwise(F.lit(0.0))),
                           F.lit(0.0), lambda acc, x: acc + x)
    kept_n = F.size(F.filter("_s", lambda k: k))
    g = g.withColumn("media_cluster", F.try_divide(kept_sum, kept_n))
    rows = g.select(*by, "cluster", "media_cluster", F.explode(F.arrays_zip("_l", "_s")).alias("_z"))
    return rows.select(*by, "cluster", F.col("_z._l.r").alias("rota_municipio"),
                       F.col("_z._l.p").alias("indice"), F.col("_z._s").alias("selecionada"),
                       "media_cluster")


def _with_cluster_sizes(routes: DataFrame, selected: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    j = join_nulls(routes, selected.select(*by, "rota_municipio", "selecionada", "media_cluster"),
                   [*by, "rota_municipio"])
    return j.withColumn("rotas_cluster", F.count(F.lit(1)).over(Window.partitionBy(*by, "cluster")))


def _with_volume_quantiles(df: DataFrame, routes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Attach p75 and p90 of route volume (over all routes, per ``by`` group) to every row."""
    q = routes.groupBy(*by).agg(F.percentile("volume_total", F.array(F.lit(0.75), F.lit(0.9))).alias("_q")).select(
        *by, F.col("_q")[0].alias("_p75"), F.col("_q")[1].alias("_p90"))
    if not by:
        return attach_row(df, q)
    return df.join(F.broadcast(q), list(by), "left")


def route_impact_terciles(routes: DataFrame, selected: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Route cost table with selection, cluster mean and the tercile-and-volume impact label."""
    r = _with_cluster_sizes(routes, selected, by).withColumn("_diff", F.col("indice") - F.col("media_cluster"))
    above = F.when(F.col("selecionada") & (F.col("_diff") > 0), F.col("_diff"))
    terc = F.percentile(above, F.array(F.lit(0.33), F.lit(0.67))).over(Window.partitionBy(*by, "cluster"))
    r = _with_volume_quantiles(r.withColumn("_t", terc), routes, by)
    diff = F.col("_diff")
    nivel = F.when(diff <= F.col("_t")[0], 0).when(diff <= F.col("_t")[1], 1).otherwise(2)
    nivel = F.least(nivel + volume_boost(F.col("volume_total"), F.col("_p75"), F.col("_p90")), F.lit(2))
    impacto = (F.when(F.col("rotas_cluster") == 1, TOO_FEW_SAMPLES)
               .when(~F.col("selecionada"), NOT_APPLICABLE)
               .when(F.col("volume_total") == 0, NOT_APPLICABLE)
               .when(F.col("indice") <= F.col("media_cluster"), OK)
               .otherwise(level_label(nivel)))
    return r.select(*by, "cluster", "rota_municipio", "mesoregiao", "faixa", "volume_total", "frete_total",
                    "distancia", "entregas", "indice", "selecionada", "media_cluster",
                    impacto.alias("impacto"))


def route_impact_pct(routes: DataFrame, selected: DataFrame) -> DataFrame:
    """Impact of each representative route from its % above the cluster mean, raised by volume."""
    r = _with_volume_quantiles(_with_cluster_sizes(routes, selected), routes)
    m = F.col("media_cluster")
    pct = F.when(m == 0, F.lit(0.0)).otherwise(F.try_divide(100 * (F.col("indice") - m), m))
    nivel = F.when(pct <= 10, 0).when(pct <= 25, 1).otherwise(2)
    nivel = F.least(nivel + volume_boost(F.col("volume_total"), F.col("_p75"), F.col("_p90")), F.lit(2))
    impacto = (F.when(~F.col("selecionada"), NOT_APPLICABLE)
               .when(F.col("rotas_cluster") == 1, TOO_FEW_SAMPLES)
               .when(m.isNull(), TOO_LITTLE_DATA)
               .when(F.col("indice") <= m, OK)
               .otherwise(level_label(nivel)))
    return r.select("rota_municipio", "cluster", "rotas_cluster", "indice", "media_cluster",
                    "volume_total", "selecionada", impacto.alias("impacto"))


def volume_temporal_label(routes: DataFrame, selected: DataFrame,
                          high: float = 10000.0, neutral: float = 5000.0) -> DataFrame:
    """Coarse label of representative routes from their total volume."""
    r = _with_cluster_sizes(routes, selected)
    rot = (F.when(~F.col("selecionada") | (F.col("rotas_cluster") == 1), "-")
           .when(F.col("volume_total") > high, "ALTO (SUGERIR AÇÃO)")
           .when(F.col("volume_total") > neutral, "NEUTRO (ANÁLISE NECESSÁRIA)")
           .otherwise("EM REDUÇÃO (MONITORAR)"))
    return r.select("rota_municipio", "volume_total", "selecionada", "rotas_cluster", rot.alias("rotulo"))


def lone_route_suggestion(d: DataFrame) -> DataFrame:
    """Advice per period for routes that are alone in their cluster, where no cluster mean can judge them.

    Routes up to the period's 75th percentile of volume get '-', larger ones the class of their whole price history.
    """
    from fretekit.operators.routes import route_temporal_class

    cost = route_cost_by_period(d)
    limits = cost.groupBy("periodo").agg(F.percentile("volume_total", F.lit(0.75)).alias("limite"))
    alone = (cost.withColumn("_rotas", F.count(F.lit(1)).over(Window.partitionBy("periodo", "cluster")))
             .filter(F.col("_rotas") == 1).join(limits, "periodo"))
    j = join_nulls(alone, route_temporal_class(d).select("rota_municipio", "classe"), "rota_municipio", "left")
    return j.select("periodo", "rota_municipio", "cluster", "volume_total", "limite",
                    F.when(F.col("volume_total") <= F.col("limite"), "-").otherwise(F.col("classe")).alias("sugestao"))


def route_cost_by_period(d: DataFrame, days=(90, 180, 365), by: tuple[str, ...] = ()) -> DataFrame:
    """Route cost table of each trailing period, each period computed on its own deliveries.

    Deliveries are tagged with every period they fall in (one pass), and routes,
    clusters, selection, means, quantiles and labels are all keyed by the period
    (and by ``by``, such as a site), so the three tables come from one plan.
    """
    from fretekit.operators.periods import trailing_day_windows
    from fretekit.operators.routes import route_aggregates

    keys = (*by, "periodo")
    tagged = trailing_day_windows(d, days, by=by).withColumn("periodo", F.col("periodo").cast("int"))
    routes = route_aggregates(tagged, by=keys)
    return route_impact_terciles(routes, ep_representative_routes(routes, by=keys), by=keys)
