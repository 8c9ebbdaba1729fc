"""Running monthly ledger of freights per route, kept up to date while API records land.

Each micro-batch lands in the bronze table first, where a record counts once however often it is
sent.  What the batch adds per month and route is written as a part of its own, and the months that it
touches are summed again from their parts.  All three writes replace the partitions of the same batch or
month, so a batch that is repeated after a stop changes nothing, and late invoices only touch their month.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretekit.functions.parsing import clean_text
from fretekit.sources.sinks import write_partitions
from fretekit.streaming import api_stream

PART_SCHEMA = ("rota string, entregas bigint, volume_total double, frete_total double, ton_km double, "
               "ultima_chegada timestamp_ntz, mes date, lote bigint")
LEDGER_SCHEMA = ("rota string, entregas bigint, volume_total double, frete_total double, preco double, "
                 "ultima_chegada timestamp_ntz, mes date")
COLUMNS = ("mes", "rota", "entregas", "volume_total", "frete_total", "preco", "ultima_chegada")


def counted(bronze: DataFrame) -> DataFrame:
    """Bronze records with an invoice date and positive, finite tons, km and freight."""
    kept = bronze.where("data_faturamento is not null")
    for c in ("volume_ton", "distancia_km", "frete_brl"):
        # NaN sorts above infinity
        kept = kept.where((F.col(c) > 0) & (F.col(c) < float("inf")))
    return kept


def month_parts(bronze: DataFrame) -> DataFrame:
    """Sums of the counted records per month of invoice and route; records without a route are a group of their own."""
    return (counted(bronze).groupBy(F.trunc("data_faturamento", "month").alias("mes"), clean_text("rota").alias("rota"))
            .agg(F.count(F.lit(1)).alias("entregas"), F.sum("volume_ton").alias("volume_total"),
                 F.sum("frete_brl").alias("frete_total"), F.sum(F.col("volume_ton") * F.col("distancia_km")).alias("ton_km"),
                 F.max("recebido_em").alias("ultima_chegada")))


def ledger(parts: DataFrame) -> DataFrame:
    """One row per month and route from the parts of all batches."""
    return (parts.groupBy("mes", "rota").agg(
        F.sum("entregas").alias("entregas"), F.sum("volume_total").alias("volume_total"), F.sum("frete_total").alias("frete_total"),
        F.sum("ton_km").alias("ton_km"), F.max("ultima_chegada").alias("ultima_chegada"))
        .withColumn("preco", F.col("frete_total") / F.col("ton_km")).select(*COLUMNS))


def update_ledger(spark: SparkSession, batch_id: int, out: str) -> None:
    """Bring the ledger below ``out`` up to date with the bronze records of one batch."""
    bronze, parts = os.path.join(out, "bronze"), os.path.join(out, "parcelas")
    landed = api_stream.read_batch(spark, bronze, batch_id)
    if landed is None:
        return
    new = month_parts(landed).withColumn("lote", F.lit(batch_id).cast("bigint")).persist()
    try:
        months = [r.mes for r in new.select("mes").distinct().collect()]
        if months:
            write_partitions(new.hint("rebalance", "mes"), parts, "mes", "lote")
            touched = spark.read.schema(PART_SCHEMA).parquet(parts).where(F.col("mes").isin(months))
            write_partitions(ledger(touched).hint("rebalance", "mes"), os.path.join(out, "livro"), "mes")
    finally:
        new.unpersist()


def run_ledger_stream(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the stream from ``landing`` into the tables below ``out``; returns the query."""
    return api_stream.run_api_stream(
        spark, landing, os.path.join(out, "bronze"), os.path.join(out, "quarentena"), os.path.join(out, "checkpoint"), glob,
        max_files_per_trigger, available_now, after=lambda batch_id: update_ledger(spark, batch_id, out))


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The ledger as written so far; empty before the first counted record."""
    path = os.path.join(out, "livro")
    if not api_stream.exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA).select(*COLUMNS)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*COLUMNS)
