"""One list of carriers from sources that spell and code them differently.

Deliveries carry a carrier's code, its name, or both; names come in several spellings and a code may change.
Rows that share a code or a name, directly or through other rows, belong to one carrier.  The rows are
first counted per distinct code and spelling, so the links between them follow the number of carriers, not of deliveries.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fretekit.operators.graph import components


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Accents composed, upper case, single spaces; null when nothing is left."""
    return names.map(lambda s: " ".join(unicodedata.normalize("NFC", s).upper().split()) or None, na_action="ignore")


def spellings(rows: DataFrame) -> DataFrame:
    """Source rows per distinct ``codigo`` and ``grafia`` (name as given), with the plain ``nome``.

    ``rows`` has the columns ``codigo`` and ``nome`` as given; rows with neither code nor name are left out.
    """
    code = F.trim("codigo")
    counted = (rows.groupBy(F.when(code != "", code).alias("codigo"), F.col("nome").alias("grafia"))
               .agg(F.count(F.lit(1)).alias("linhas")))
    return (counted.withColumn("nome", plain_name("grafia")).where("codigo is not null or nome is not null")
            .withColumn("grafia", F.when(F.col("nome").isNotNull(), F.col("grafia"))))


def _most_frequent_name(s: DataFrame) -> DataFrame:
    """Name with most rows per ``grupo``, ties to the first by code point."""
    per_name = s.where("nome is not null").groupBy("grupo", "nome").agg(F.sum("linhas").alias("n"))
    return per_name.groupBy("grupo").agg(F.min_by("nome", F.struct(-F.col("n"), "nome")).alias("transportadora"))


def carrier_master(rows: DataFrame) -> DataFrame:
    """One row per carrier: identifier, usual name, all codes and names, number of spellings and of source rows.

    The identifier is ``C`` and the carrier's first code, or ``N`` and its first name when it has no code.
    """
    s = spellings(rows).withColumns({"c": F.concat(F.lit("C"), "codigo"), "n": F.concat(F.lit("N"), "nome")}).checkpoint()
    # codes sort before names, so the smallest node of a group is also its identifier
    groups = components(s.where("c is not null and n is not null").select("c", "n"))
    s = (s.withColumn("node", F.coalesce("c", "n")).join(groups, "node", "left")
         .withColumn("grupo", F.coalesce("root", "node")))
    lists = s.groupBy("grupo").agg(
        F.array_sort(F.collect_set("codigo")).alias("codigos"), F.array_sort(F.collect_set("nome")).alias("nomes"),
        F.count_distinct("grafia").alias("grafias"), F.sum("linhas").alias("linhas"))
    return (lists.join(_most_frequent_name(s), "grupo", "left")
            .select(F.col("grupo").alias("identificador"), "transportadora", "codigos", "nomes", "grafias", "linhas"))


def carrier_lookup(master: DataFrame) -> DataFrame:
    """The carrier of every code and every plain name: ``tipo`` (codigo or nome), ``valor``, ``identificador``."""
    def part(kind: str, column: str) -> DataFrame:
        return master.select(F.lit(kind).alias("tipo"), F.explode(column).alias("valor"), "identificador")

    return part("codigo", "codigos").unionByName(part("nome", "nomes"))
