"""Delivery exports of several sites as CSV files, workbooks or Parquet, merged into one table of deliveries.

The same delivery may stand in the exports of two sites, and several times in one.  After cleaning,
rows that are equal in every column are one delivery; the sites that exported it are listed with it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretekit.sources import fretes
from fretekit.sources.workbooks import read_workbooks

# Text comes back as written: quotes are doubled, and line breaks and outer spaces belong to the field.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "charToEscapeQuoteEscaping": '"'}
REQUIRED = ("registro", *fretes.RAW_COLUMNS)
CLEAN_COLUMNS = [c for c in fretes.DELIVERY_COLUMNS if c != "linha"]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an export by its file type: ``.csv``, ``.xlsx`` or ``.parquet``; a folder without an ending holds CSV files."""
    kind = os.path.splitext(path.rstrip("/"))[1].lower()
    if kind in (".csv", ""):
        return spark.read.options(**CSV_OPTIONS).csv(path)
    if kind == ".xlsx":
        return read_workbooks(spark, path)
    if kind == ".parquet":
        return spark.read.parquet(path)
    raise ValueError(f"cannot read {kind} files: {path}")


def read_site_exports(spark: SparkSession, exports: dict[str, str]) -> DataFrame:
    """All rows of the exports (site name -> file or folder), as text, with their site as ``base``.

    Fails before reading any rows if an export lacks a required column.
    """
    parts = []
    for site, path in exports.items():
        export = read_table(spark, path)
        try:
            fretes.require_columns(export, REQUIRED)
        except ValueError as error:
            raise ValueError(f"export of {site}: {error}") from None
        parts.append(export.select(F.lit(site).alias("base"), *[F.col(c).cast("string") for c in REQUIRED]))
    return reduce(DataFrame.unionByName, parts)


def _valid_deliveries(rows: DataFrame) -> DataFrame:
    numbered = rows.withColumn("linha", F.col("registro").cast("bigint"))
    parsed = fretes.parse_rows(numbered, ("base",)).filter(~F.col("_rodape"))
    return fretes.with_prices(parsed.filter(fretes.reject_reason().isNull()))


def merge_site_exports(rows: DataFrame) -> DataFrame:
    """One row per valid delivery: its smallest ``registro``, the ``bases`` that exported it, and its columns."""
    return (_valid_deliveries(rows).groupBy(*CLEAN_COLUMNS)
            .agg(F.min("linha").alias("registro"), F.array_sort(F.collect_set("base")).alias("bases"))
            .select("registro", "bases", *CLEAN_COLUMNS))


def load_site_exports(rows: DataFrame) -> DataFrame:
    """One row per valid delivery row, repeats included: ``registro``, ``base`` and the clean columns."""
    return _valid_deliveries(rows).select(F.col("linha").alias("registro"), "base", *CLEAN_COLUMNS)
