"""Language identification with averaged subword embeddings and a linear softmax.

Letters are lower-cased, everything else separates words.  Runs of two and three characters,
word edges included, are hashed into buckets; a text is the mean of its runs' embeddings, and a
linear layer turns that mean into one score per language.  Embeddings and layer are trained
together by stochastic gradient descent on a bounded sample of labelled texts.  A fifth of the
sample is set aside to calibrate: a temperature turns scores into probabilities, and the
rejection limit is the lowest one that keeps the accepted predictions as precise as asked.

A text in a language that was not learned can still have a high probability, as it shares that among the learned ones
only.  So a text must also be familiar: its subwords must be about as common in the predicted language as
those of the texts set aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretekit.llm.words import slices, sums

BUCKETS = 1 << 13
#: Labelled texts that the model is fitted on, over all languages.
SAMPLE_ROWS = 4000
#: Text bytes handled at once; each takes some fifty bytes of arrays.
SLICE_BYTES = 1 << 20
#: Share of rightly recognised texts that each of the two limits may reject.
LOST = 0.005
TABLES: list[np.ndarray] = []


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, the score that each bucket adds, the calibration, and how common buckets are."""

    languages: list[str]
    weights: np.ndarray  # bucket x language
    bias: np.ndarray
    temperature: float
    least_score: float
    familiar: np.ndarray  # bucket x language, log share
    least_familiar: np.ndarray  # of each language


def _letters() -> np.ndarray:
    """Whether each code point is a letter; the table is made once in a task."""
    if not TABLES:
        TABLES.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return TABLES[0]


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of all texts, and where each text's subwords start."""
    lowered = [(t or "").lower() for t in texts]
    chars = np.frombuffer(("\n" + "\n".join(lowered) + "\n\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[chars]
    chars = np.where(letter, chars, 0).astype(np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lowered], dtype=np.int64)
    two = chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1]
    three = two * np.uint32(0x85EBCA6B) + chars[2:]
    # a run of two needs a letter, a run of three one in its middle
    keep = np.stack([letter[:-2] | letter[1:-1], letter[1:-1]], axis=1)
    grams = np.stack([two, three], axis=1)
    buckets = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(19))[keep]
    before = np.concatenate([[0], np.cumsum(keep.sum(1), dtype=np.int64)])
    return buckets, before[np.concatenate([[0], ends])]


def _sample(docs: DataFrame, text_col: str, lang_col: str, rows: int) -> tuple[list[str], np.ndarray, list]:
    """Subword counts of about ``rows`` labelled texts, as many of each language where there are enough."""
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], np.zeros(0, int), []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / len(counts) / n))])
    known = known.withColumn("draw", F.xxhash64("text", F.lit("language sample")))
    drawn = F.pmod("draw", F.lit(1 << 20)) / float(1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            found, starts = subwords(part.column("text").to_pylist())
            each = [np.unique(found[a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), part.column("draw"), pa.array([x.astype(np.int32) for x, _ in each], pa.list_(pa.int32())),
                 pa.array([n.astype(np.int32) for _, n in each], pa.list_(pa.int32()))],
                ["lang", "draw", "bucket", "n"])

    # repeated texts are drawn together, so the bound holds for distinct texts
    taken = (known.where(drawn < share[F.col("lang")]).dropDuplicates(["text"])
             .mapInArrow(count, "lang string, draw long, bucket array<int>, n array<int>").where("size(bucket) > 0")
             .toPandas().sort_values(["lang", "draw"]))
    languages = sorted(set(taken["lang"]))
    return languages, np.searchsorted(languages, taken["lang"].to_numpy(str)) if languages else np.zeros(0, int), [
        (np.asarray(b), np.asarray(n)) for b, n in zip(taken["bucket"], taken["n"])]


def _dense(rows: list) -> np.ndarray:
    """Mean over each text's subwords, spread over the buckets."""
    out = np.zeros((len(rows), BUCKETS), np.float32)
    for k, (bucket, n) in enumerate(rows):
        out[k, bucket] = n / n.sum()
    return out


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS,
          precision: float = 0.98, size: int = 16, epochs: int = 12, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Fit a model on a sample of the rows that have text and language.

    Without such rows the model knows no language and rejects every text.
    """
    languages, label, rows = _sample(docs, text_col, lang_col, sample_rows)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    aside, fit = order[:len(rows) // 5], order[len(rows) // 5:]
    embed = rng.normal(0, 0.3, (BUCKETS, size)).astype(np.float32)
    layer, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs if len(languages) > 1 else 0):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            x = _dense([rows[k] for k in batch])
            mean = x @ embed
            wrong = _softmax(mean @ layer + bias)
            wrong[np.arange(len(batch)), label[batch]] -= 1
            wrong /= len(batch)
            back = wrong @ layer.T
            layer -= step * 0.1 * mean.T @ wrong
            bias -= step * 0.01 * wrong.sum(0)
            embed -= step * 10 * x.T @ back
    weights = embed @ layer
    aside = aside if len(aside) else order
    scores = np.concatenate([_dense([rows[k] for k in part]) @ weights + bias
                             for part in np.array_split(aside, len(aside) // 256 + 1)]) if len(aside) else np.zeros((0, 1))
    familiar = np.full((BUCKETS, len(languages)), 0.1 / BUCKETS)
    for k in fit if len(fit) else order:
        bucket, n = rows[k]
        familiar[bucket, label[k]] += n / n.sum() / max(1, (label[fit] == label[k]).sum())
    familiar = np.log(familiar).astype(np.float32)
    right = aside[scores.argmax(1) == label[aside]] if len(aside) else aside
    common = np.array([np.average(familiar[rows[k][0], label[k]], weights=rows[k][1]) for k in right])
    least = np.array([np.quantile(own, LOST) if len(own := common[label[right] == k]) else -np.inf for k in range(len(languages))])
    return LanguageModel(languages, weights, bias, *_calibrate(scores, label[aside], precision), familiar, least)


def _softmax(scores: np.ndarray) -> np.ndarray:
    if not scores.size:
        return scores
    grown = np.exp(scores - scores.max(1, keepdims=True))
    return grown / grown.sum(1, keepdims=True)


def _calibrate(scores: np.ndarray, label: np.ndarray, precision: float) -> tuple[float, float]:
    """Temperature of least log loss, and the lowest score limit that accepts precisely enough.

    The limit is never below what nearly all rightly recognised texts reach.
    """
    if not len(label):
        return 1.0, 0.0
    steps = np.geomspace(0.2, 10, 40)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(label)), label] + 1e-9).mean() for t in steps]
    temperature = float(steps[int(np.argmin(loss))])
    chance = _softmax(scores / temperature)
    order = np.argsort(-chance.max(1), kind="stable")
    right = (chance.argmax(1) == label)[order]
    usual = float(np.quantile(chance.max(1)[order][right], LOST)) if right.any() else 1.0
    good = np.flatnonzero(np.cumsum(right) >= precision * np.arange(1, len(right) + 1))
    if len(good) and good[-1] == len(right) - 1:
        return temperature, usual  # precise enough without rejecting anything
    return temperature, max(usual, float(chance.max(1)[order[good[-1]]])) if len(good) else 1.0


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language (``und`` without letters), its probability, and whether the text is rejected."""
    found, starts = subwords(texts)
    n = np.diff(starts)
    if not model.languages:
        return np.full(len(texts), "und", object), np.zeros(len(texts)), np.ones(len(texts), bool)
    mean = np.stack([sums(column[found], starts) for column in model.weights.T], axis=1) / np.maximum(n, 1)[:, None]
    chance = _softmax((mean + model.bias) / model.temperature)
    best = chance.argmax(1)
    score = np.where(n > 0, np.clip(chance[np.arange(len(best)), best], 0, 1), 0.0)
    language = np.where(n > 0, np.array(model.languages, object)[best], "und")
    common = sums(model.familiar[found, np.repeat(best, n)], starts) / np.maximum(n, 1)
    # float sums differ in their last digits
    strange = (score < model.least_score - 1e-6) | (common < model.least_familiar[best] - 1e-4)
    return language, score, (n == 0) | strange


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` and ``rejected`` for every row, from its whole text.

    A missing, empty or letterless text is ``und`` with score 0 and rejected.  Repeated rows are
    returned repeatedly, ids may be missing, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            language, score, rejected = predict(model, part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(language, pa.string()), pa.array(score), pa.array(rejected)],
                ["id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed(
        "id", id_col)


def drop_rejected(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose language the model accepts, unchanged and without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col, SLICE_BYTES):
            yield part.filter(pa.array(~predict(model, part.column(text_col).to_pylist())[2]))

    return docs.mapInArrow(run, docs.schema)
