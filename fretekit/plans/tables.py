"""Input tables of a data folder and the clean deliveries derived from them."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from fretekit.functions.parsing import clean_text
from fretekit.operators.microregion import with_microregion
from fretekit.sources import fretes
from fretekit.sources.sinks import run_folder, table_exists, write_table

EXPORT = "fretes_raw.parquet"
DICTIONARY = "mapa_microrregiao.parquet"
API = "registros_api.parquet"
SITES = "fretes_bases.parquet"


def table_path(base: str, name: str) -> str:
    return os.path.join(base, name)


def raw_export(spark: SparkSession, base: str) -> DataFrame:
    """The delivery export as handed over, with each row's position ``linha``."""
    return fretes.read_export(spark, table_path(base, EXPORT))


def dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Plant text to micro-region rules (prioridade, chave, microrregiao)."""
    return spark.read.parquet(table_path(base, DICTIONARY))


def api_records(spark: SparkSession, base: str) -> DataFrame:
    """Landed freight API records (registro_id, recebido_em, endpoint, payload)."""
    return spark.read.parquet(table_path(base, API))


SILVER_KEY = "fretekit.silver.deliveries"


def use_silver(spark: SparkSession, base: str, path: str) -> None:
    """Let later queries on ``base`` read the clean deliveries written at ``path``.

    The silver job writes the deliveries once; gold queries then scan that table
    (with column pruning and filter pushdown) instead of re-cleaning the export.
    The setting lives in the session's configuration.
    """
    spark.conf.set(f"{SILVER_KEY}.{os.path.abspath(base)}", path)


def silver_path(spark: SparkSession, base: str) -> str | None:
    return spark.conf.get(f"{SILVER_KEY}.{os.path.abspath(base)}", None)


def export_fingerprint(spark: SparkSession, base: str, *names: str) -> str:
    """Changes with the sizes and times of the export's files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(base, EXPORT))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, listed = fs.listFiles(path, True), []
    while files.hasNext():
        file = files.next()
        listed.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
    return hashlib.sha1("\n".join([*names, *sorted(listed)]).encode()).hexdigest()[:16]


CLEANED_KEY = "fretekit.cleaned.deliveries"


def cleaned_path(spark: SparkSession, base: str) -> str:
    """Where the session keeps the clean deliveries of an export, which are written when they are first needed.

    Collapsing repeats moves every raw row with all of its texts.  Queries read the deliveries several times, so that
    is done once, and each reading takes only the columns it needs.
    """
    key = f"{CLEANED_KEY}.{export_fingerprint(spark, base)}"
    path = spark.conf.get(key, None)
    if not path or not table_exists(spark, path):
        path = run_folder(spark, "entregas")
        write_table(fretes.clean_deliveries(raw_export(spark, base)), path)
        spark.conf.set(key, path)
    return path


def deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Clean deliveries of the export: the silver table when one is registered, else those the session cleaned."""
    path = silver_path(spark, base) or cleaned_path(spark, base)
    return spark.read.parquet(path).select(*fretes.DELIVERY_COLUMNS)


def plant_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned plant text of the export (column ``texto``), read from that one column."""
    raw = spark.read.parquet(table_path(base, EXPORT))
    return raw.select(clean_text("nm_centro_origem_unidade").alias("texto"))


def deliveries_with_microregion(spark: SparkSession, base: str) -> DataFrame:
    """Clean deliveries with the micro-region of their origin plant."""
    return with_microregion(deliveries(spark, base), dictionary(spark, base),
                            texts=plant_texts(spark, base))
