"""Quality rules per document, backed by the record of the host it comes from.

Each document is measured on its whole text.  A document fails by itself when it is too short or
mostly repeats itself.  For every host the failures of each rule are counted, and the host's failure
rate is shrunk towards the rate of all hosts with a beta prior fitted to them, so that a host of a few
documents is not judged by chance.  A host whose shrunk rate of a rule exceeds ``max_rate`` is
rejected with all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretekit.llm.words import inside, slices, split_words, sums, text_bytes, window_codes, word_codes
from fretekit.sources.sinks import shared_dir

WINDOW = 8
#: Join keys per host.
SPREAD = 64
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Failure of each rule as a condition on a document's measures.
RULES = {
    "few_words": "n_words < 20",
    "repeats": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * word_chars",
    "lines": "n_dup_lines > 20 and 5 * n_dup_lines > n_words",
}


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The five measures of every text, in the order of ``MEASURES``."""
    words, starts = split_words(texts)
    codes = word_codes(words)
    chars = sums(pc.utf8_length(words).to_numpy(zero_copy_only=False), starts)
    data, at = text_bytes(texts)
    return [np.diff(starts), chars, sums(SYMBOLS[data], at), _repeated_lines(texts), _repeated_words(codes, starts)]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    lines = parts.flatten().dictionary_encode()
    code = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    full = pc.match_substring_regex(lines.dictionary, r"[^ \t\n\v\f\r]").to_numpy(zero_copy_only=False)[code]
    owner, code = owner[full], code[full]
    first = np.unique(owner * (len(lines.dictionary) + 1) + code) // (len(lines.dictionary) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(first, minlength=len(texts))


def _repeated_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words inside a window of eight words that occurs at least twice in the text."""
    at = inside(starts, WINDOW)
    owner = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    grams = window_codes(codes, WINDOW)[at] ^ ((owner[at] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(grams)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    step = np.zeros(len(codes) + 1, np.int64)
    if len(twice):
        found = at[np.isin(grams, twice)]
        step[found] += 1
        step[found + WINDOW] -= 1
    return sums(np.cumsum(step[:-1]) > 0, starts)


def document_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """``id_col``, ``host`` and the measures of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [pa.array(x.astype(np.int64)) for x in measure(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("host"), *found], ["id", "host", *MEASURES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    kinds = [f"{x.name} {x.dataType.simpleString()}" for x in rows.schema[:2]] + [f"{m} long" for m in MEASURES]
    return rows.mapInArrow(run, ", ".join(kinds)).withColumnRenamed("id", id_col)


def host_verdicts(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, the shrunk failure rate of each rule, and ``host_rejected``.

    The prior's mean is the failure rate of all documents; its strength follows from how much the
    hosts' rates differ beyond chance (method of moments), and is at least ten documents.
    """
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), *[F.count_if(F.expr(rule)).alias(f"{name}_failed") for name, rule in RULES.items()])
    spread = []
    for name in RULES:
        mean = F.sum(f"{name}_failed") / F.sum("n")
        rate = F.col(f"{name}_failed") / F.col("n")
        spread += [mean.alias(f"{name}_mean"),
                   (F.sum(F.col("n") * rate * rate) / F.sum("n") - mean * mean).alias(f"{name}_var")]
    both = hosts.crossJoin(F.broadcast(hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("all"), *spread)))  # one row
    for name in RULES:
        mean, chance = F.col(f"{name}_mean"), F.col(f"{name}_mean") * (1 - F.col(f"{name}_mean"))
        excess = F.col(f"{name}_var") - chance * F.col("hosts") / F.col("all")
        strength = F.greatest(F.lit(10.0), F.when(excess > 0, chance / excess - 1).otherwise(F.lit(1e6)))
        both = both.withColumn(f"{name}_rate", (F.col(f"{name}_failed") + strength * mean) / (F.col("n") + strength))
    rates = [f"{name}_rate" for name in RULES]
    return both.select("host", "n", *rates, (F.greatest(*rates) > max_rate).alias("host_rejected"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_rate: float = 0.5) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``id_col``, the measures, ``base_failed`` (too short or mostly repetition), ``host_rejected`` and
    ``kept``.  A missing or empty text has no words and fails.  Documents without a host are judged by themselves;
    repeated rows are returned repeatedly and count repeatedly; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    measured = document_measures(docs, id_col, text_col, host_col).checkpoint()
    # documents of one host are spread over several keys, so that a large host is not one task
    verdicts = host_verdicts(measured, max_rate).select(
        "host", "host_rejected", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    measured = measured.withColumn("part", F.pmod(F.xxhash64(id_col, *MEASURES), F.lit(SPREAD)).cast("int"))
    failed = F.expr(f"({RULES['few_words']}) or ({RULES['repeats']})")
    return (measured.join(verdicts, ["host", "part"], "left")
            .withColumns({"base_failed": failed, "host_rejected": F.coalesce("host_rejected", F.lit(False))})
            .select(id_col, *MEASURES, "base_failed", "host_rejected",
                    (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept")))
