"""Micro-region of a plant or route text from the ordered substring dictionary.

Rule: the micro-region of the rule with the smallest priority whose key occurs in
the upper-cased text; no rule matches -> the text itself; empty or missing text ->
UNKNOWN.  Matching is exact on code points.

The dictionary is a table, not code.  Matching is an equi-join: every distinct
text is cut into its substrings of the lengths the dictionary's keys have, and
those substrings are joined to the keys.  Only the distinct texts take part (one
row per plant or route, not per delivery), and the result is joined back to the
deliveries as a small keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretekit.operators.joins import join_small

UNKNOWN = "UNKNOWN"


# Dictionaries up to this many rules are joined by broadcast.
MAX_BROADCAST_RULES = 1_000_000


def key_lengths(dictionary: DataFrame) -> tuple[list[int], int]:
    """Distinct key lengths of the dictionary (at most the longest key's length) and its rule count."""
    rows = dictionary.groupBy(F.length("chave").alias("n")).agg(F.count(F.lit(1)).alias("c")).collect()
    return sorted(r["n"] for r in rows if r["n"] and r["n"] > 0), sum(r["c"] for r in rows)


def _cut(text, n: int):
    """Lambda for ``transform``: the substring of length ``n`` starting at position i."""
    return lambda i: F.substring(text, i, n)


def map_texts(texts: DataFrame, dictionary: DataFrame, col: str = "texto") -> DataFrame:
    """For distinct non-empty upper-case texts in ``col``: (col, microrregiao)."""
    lengths, rules_count = key_lengths(dictionary)
    t = F.col(col)
    pieces = [
        F.when(F.length(t) >= n,
               F.transform(F.sequence(F.lit(1), F.length(t) - n + 1), _cut(t, n)))
        .otherwise(F.array().cast("array<string>"))
        for n in lengths
    ]
    candidates = texts.select(t, F.explode(F.flatten(F.array(*pieces)) if pieces
                                           else F.array().cast("array<string>")).alias("chave"))
    rules = dictionary.select("chave", "prioridade", "microrregiao")
    if rules_count <= MAX_BROADCAST_RULES:
        rules = F.broadcast(rules)
    hits = (candidates.join(rules, "chave")
            .groupBy(col).agg(F.min_by("microrregiao", "prioridade").alias("microrregiao")))
    return (texts.join(hits, col, "left")
            .select(t, F.coalesce(F.col("microrregiao"), t).alias("microrregiao")))


def with_microregion(df: DataFrame, dictionary: DataFrame, text_col: str = "centro_origem",
                     out_col: str = "microrregiao", texts: DataFrame | None = None) -> DataFrame:
    """Add the micro-region of an already cleaned (trimmed, upper-case) text column.

    ``texts`` may hold a superset of the texts to map (one column ``texto``), for
    instance taken straight from one column of the raw input, which is cheaper to
    list than the texts of the finished rows; extra texts do not change the result.
    """
    if texts is None:
        texts = df.select(F.col(text_col).alias("texto"))
    texts = texts.filter(F.col("texto").isNotNull()).distinct()
    mapping = map_texts(texts, dictionary, "texto").withColumnRenamed("texto", text_col)
    out = join_small(df, mapping.withColumnRenamed("microrregiao", out_col), text_col, "left")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(UNKNOWN)))


def origin_microregion(deliveries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per distinct plant text (null included): micro-region and deliveries."""
    counts = deliveries.groupBy("centro_origem").agg(F.count(F.lit(1)).alias("entregas"))
    mapped = with_microregion(counts, dictionary)
    return mapped.select("centro_origem", "microrregiao", "entregas")


def route_origin(route: str = "rota_microregiao"):
    """Text before the first '-' of a route, trimmed (whole text when there is no '-')."""
    return F.trim(F.substring_index(F.col(route), "-", 1))


def route_microregion(deliveries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Micro-region of the origin side of every distinct micro-region route text."""
    routes = (deliveries.select("rota_microregiao").filter(F.col("rota_microregiao").isNotNull())
              .distinct().withColumn("origem", route_origin()))
    keyed = routes.withColumn("_texto", F.upper("origem"))
    texts = keyed.select(F.col("_texto").alias("texto")).filter(F.col("texto") != "").distinct()
    mapping = map_texts(texts, dictionary, "texto").withColumnRenamed("texto", "_texto")
    out = join_small(keyed, mapping, "_texto", "left")
    return out.select("rota_microregiao", "origem",
                      F.coalesce(F.col("microrregiao"), F.lit(UNKNOWN)).alias("microrregiao"))
