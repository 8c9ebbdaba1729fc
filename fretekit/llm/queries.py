"""The corpus operators applied to the whole tables of a data folder.

Every function takes ``(spark, folder)``.  The folder holds ``documents.parquet`` (doc_id,
text, lang, source), ``pages.parquet`` (page_id, url, html), ``benchmark.parquet`` (item_id,
text) and ``conversations.parquet`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretekit.llm import (chat, collocations, decontamination, host_rules, interpolation, language, licences, manifest,
                          mixing, repeats, secrets, warc)
from fretekit.llm import near_duplicates as near
from fretekit.sources.sinks import run_folder

#: Shares of the training mix: kinds of text, then languages within each kind; sources share equally.
MIX_WEIGHTS = {("prose",): 8, ("table",): 1, ("licensed",): 1} | {
    (kind, lang): weight for kind in ("prose", "table", "licensed")
    for lang, weight in {"en": 5, "de": 2, "fr": 2, "es": 1}.items()}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """Fold of a document by its id; fold 0 is held out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def mix_levels() -> dict:
    """Levels of the mix's tree: kind of text, language, source."""
    text = F.col("text")
    kind = (F.when(text.rlike(r"(?i)\b(licen[sc]e|copyright)\b"), "licensed")
            .when(F.regexp_count(text, F.lit(r"\|")) * 20 > F.length(text), "table").otherwise("prose"))
    return {"domain": kind, "lang": "lang", "source": "source"}


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and epochs of a training mix as large as the corpus, with the target shares."""
    return mixing.draw_mix(_table(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS, epochs=4)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training text from each speaker's point of view."""
    return chat.render_perspectives(_table(spark, folder, "conversations"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and read them back as one ordered capture history."""
    path = run_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.capture_history(warc.read_archives(spark, path))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), length=200).drop("kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it and its host pass the rules."""
    return host_rules.judge_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model of the four folds in five that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(_fold(5) != 0))
    return language.identify(docs, model).withColumn("held_out", _fold(5) == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the place of the best match."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, by a model of the nine folds in ten that are not held out."""
    return interpolation.score_texts(_table(spark, folder, "documents"), _fold(10))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and whether it holds for rows of which some were tampered with.

    The tampered copies (ids whose checksum 7 divides) claim one character more than the manifest's rows.
    """
    docs = _table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    claimed = [F.col(c).cast("long") + 1 if c == "n_chars" else F.col(c) for c in columns]
    proofs = manifest.build_manifest(docs, run_folder(spark, "manifest"), columns, keep={
        "claimed": F.when(_fold(7) == 0, manifest.leaf_digest(claimed))})
    return (proofs.withColumn("folded_root", manifest.folded_root(F.coalesce("claimed", "leaf"), "siblings", "sides"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: where they are named, and the labels of names and notices.

    The score is the best notice's share in place, and one half at least where a licence is named.
    """
    found = licences.scan_licences(_table(spark, folder, "documents"))
    starts, base, notices = F.col("named.start"), F.col("named.label"), F.col("notices.label")

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    named = F.size("named") > 0
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(base).alias("base_labels"), listed(F.concat(base, notices)).alias("labels"),
        F.greatest(F.when(named, 0.5).otherwise(0.0), F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))
