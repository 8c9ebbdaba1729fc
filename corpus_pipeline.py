"""Corpus preparation from raw documents to a training mix.

``run`` applies ``STAGES`` to the documents of a data folder; each stage's result is written
to the session's shared folder and read back before the next one starts.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretekit.llm import decontamination, language, mixing, near_duplicates, secrets
from fretekit.llm.queries import MIX_WEIGHTS, mix_levels
from fretekit.sources.sinks import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language a model of the labelled documents rejects."""
    return language.drop_rejected(docs, language.train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts."""
    return secrets.mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents to the target shares: a row per drawn document and ``epoch``.

    Ids may be missing or repeated, so rows are told apart by all their columns; equal rows are drawn together.
    """
    keyed = docs.withColumn("row_key", F.struct(*[c for c in docs.columns if c != "text"], F.xxhash64("text").alias("code")))
    drawn = mixing.draw_mix(keyed, mix_levels(), MIX_WEIGHTS, epochs=4, id_col="row_key").select("row_key", "epoch").distinct()
    return keyed.join(drawn, "row_key").select(*docs.columns, "epoch")


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("secret scan", hide_secrets),
    ("mixing to target weights", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents; returns the last stage's rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
