"""Draw a training mix whose token shares follow target weights over a tree of groups.

The tree's levels are columns, for instance domain, language and source.  The token budget is handed
down from the root: the children of a node share its budget by weight.  A child can use at most its
tokens times ``epochs``; what it cannot use goes to its siblings by their weights, and only what all of
them cannot use goes back to the parent's siblings.  Each leaf then spends its budget on whole passes
over its documents and on the beginning of one more pass, each in an order of its own set by the seed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fretekit.sources.sinks import shared_dir

#: A leaf's last pass is cut into so many pieces of its random order; only one of them is sorted.
PIECES_BITS = 12
#: Join keys per leaf.
SPREAD = 64
WORDS = r"[^\x20\x09-\x0D]+"


def _path(levels: list[str], depth: int) -> Column:
    """Key of a node: its values down to ``depth``, missing ones included."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in levels[:depth]])) if depth else F.lit("[]")


def _weight(levels: list[str], depth: int, weights: Mapping[tuple, float]) -> Column:
    """Weight of a node at ``depth`` among its siblings; 1 where none is given."""
    found = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == depth:
            same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(levels, path)])
            found = F.when(same, F.lit(float(weight))).otherwise(found)
    return found


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple, float], epochs: int = 4,
                 budget: float | None = None) -> DataFrame:
    """Token budget of every leaf: ``leaves`` (columns ``levels`` and ``tokens``) with ``leaf`` and ``budget``.

    ``weights`` maps paths such as ``("web",)`` or ``("web", "en")`` to weights among siblings.  Without
    ``budget``, the mix is as large as the corpus.  It is smaller where the tree cannot fill it.
    """
    total = F.sum("tokens") if budget is None else F.lit(float(budget))
    above = leaves.agg(F.lit("[]").alias("node"), F.coalesce(F.least(total, epochs * F.sum(
        F.when(_usable(levels, weights), F.col("tokens")).otherwise(0))), F.lit(0.0)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        siblings = Window.partitionBy("parent")
        ranked = siblings.orderBy(F.col("most") / F.col("weight"), "node")
        upto = ranked.rowsBetween(Window.unboundedPreceding, -1)
        most = epochs * F.sum(F.when(_usable(levels, weights), F.col("tokens")).otherwise(0))
        nodes = (leaves.groupBy(*levels[:depth]).agg(most.cast("double").alias("most"))
                 .select(_path(levels, depth - 1).alias("parent"), _path(levels, depth).alias("node"), "most",
                         _weight(levels, depth, weights).alias("weight")).where("weight > 0 and most > 0"))
        # a child is full if its fair share of what smaller children leave over exceeds what it can use
        left = F.col("budget") - F.coalesce(F.sum("most").over(upto), F.lit(0.0))
        rest = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
        above = (nodes.join(above.withColumnRenamed("node", "parent"), "parent")
                 .withColumn("full", F.col("most") * rest <= F.col("weight") * left * (1 + 1e-12))
                 .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings))
                 .withColumn("spent", F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(siblings), F.lit(0.0)))
                 .select("node", F.when(F.col("full"), F.col("most")).otherwise(
                     (F.col("budget") - F.col("spent")) * F.col("weight") / F.col("open_weight")).alias("budget")))
    keyed = leaves.withColumn("leaf", _path(levels, len(levels)))
    return keyed.join(above.withColumnRenamed("node", "leaf"), "leaf", "left").fillna(0.0, ["budget"])


def _usable(levels: list[str], weights: Mapping[tuple, float]) -> Column:
    """Leaves without a zero weight on their path."""
    return reduce(Column.__and__, [_weight(levels, d, weights) > 0 for d in range(1, len(levels) + 1)])


def draw_mix(docs: DataFrame, levels: Mapping[str, Column | str], weights: Mapping[tuple, float], epochs: int = 4,
             budget: float | None = None, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per drawn document and epoch: ``id_col``, the levels, ``tokens`` (words) and ``epoch`` from 0.

    ``levels`` names the levels of the tree, from the top, and says how each is found in ``docs``.  Missing
    values form groups of their own.  Documents without words are never drawn.  Repeated rows are drawn or left
    out together.  A leaf's last pass ends before the document that would exceed its budget.
    """
    shared_dir(docs.sparkSession)
    names = list(levels)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("draw"),
                       F.regexp_count(F.col(text_col), F.lit(WORDS)).cast("long").alias("tokens"),
                       *[F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in levels.items()])
    rows = rows.where("tokens > 0").withColumn("leaf", _path(names, len(names))).checkpoint()
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    plan = leaf_budgets(leaves, names, weights, epochs, budget).select(
        "leaf", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("passes"),
        "budget", "tokens").withColumn("rest", F.greatest(F.col("budget") - F.col("passes") * F.col("tokens"), F.lit(0.0))).drop(
        "budget", "tokens").where("passes > 0 or rest > 0")
    # rows of one leaf are spread over several keys, so that a large leaf is not one task
    plan = plan.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    joined = rows.withColumn("part", F.pmod("draw", F.lit(SPREAD)).cast("int")).join(plan, ["leaf", "part"])
    whole = joined.where("passes > 0").select(
        "id", *names, "tokens", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("epoch"))

    order = F.xxhash64("draw", "passes", F.lit(seed))
    last = joined.where("rest > 0").withColumn("order", order).withColumn(
        "piece", F.shiftrightunsigned("order", 64 - PIECES_BITS))
    before = Window.partitionBy("leaf").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (last.groupBy("leaf", "piece").agg(F.sum("tokens").alias("size"))
              .select("leaf", "piece", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    placed = last.join(pieces, ["leaf", "piece"]).where("before < rest")
    cut = F.col("before") + F.col("size") > F.col("rest")
    inside = Window.partitionBy("leaf", "piece").orderBy("order")
    ended = (placed.where(cut).withColumn("upto", F.col("before") + F.sum("tokens").over(inside)).where("upto <= rest"))
    columns = ["id", *names, "tokens", F.col("passes").alias("epoch")]
    return (whole.unionByName(placed.where(~cut).select(columns)).unionByName(ended.select(columns))
            .withColumnRenamed("id", id_col))
