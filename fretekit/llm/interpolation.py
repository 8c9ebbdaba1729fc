"""Score texts with a bigram language model mixed by deleted interpolation.

A text is its lower-cased words and one end mark; words that training never saw count as one unknown word.
The probability of a word mixes three estimates: after the word before it, on its own, and all words alike.
Every word and every pair of neighbouring words has a count of its own, so the counts grow with the corpus.  The
weights of the mixture depend on how often the word before was seen.  Expectation-maximisation finds them on the
counts of texts that the estimates were not made from; those texts also tell how common unknown words are.

Texts are handled in slices of a few megabytes.  A slice lists each of its words and pairs once, as a 64-bit code.
The codes are dealt out to groups by their value, each group adds up its counts over the corpus, and the counts go
back to the slices that listed them.  A frequent word is one code among many of a slice, so no group is
larger than others, and no table of counts is sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretekit.llm.words import slices, split_words, sums, word_codes
from fretekit.sources.sinks import run_folder

#: Text bytes of a slice; words and pairs that repeat within it are counted there.
SLICE_BYTES = 4 << 20
#: Words of all texts for each group of codes; bounds the memory of a task that adds up counts.
GROUP_WORDS = 2_000_000
HELD_OUT, ASIDE, FIT = 0, 1, 2
Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _pack(values: np.ndarray) -> bytes:
    """Compress whole numbers.  Their first bytes, mostly zero, are put together."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view(np.uint64).reshape(count)


def _slice_texts(limit: int) -> Task:
    """Task that turns texts into slices: the codes of their distinct words, and each token's place among these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            use = batch.column("use").to_numpy()
            for own_use in np.unique(use):
                for part in slices([batch.filter(pa.array(use == own_use))], "text", limit):
                    words, starts = split_words(pc.ascii_lower(pc.fill_null(part.column("text"), "")))
                    encoded = words.dictionary_encode()
                    # place 0 is the end mark, which closes every text
                    tokens = np.zeros(len(words) + part.num_rows, np.int64)
                    tokens[np.arange(len(words)) + np.repeat(np.arange(part.num_rows), np.diff(starts))] = (
                        encoded.indices.to_numpy(zero_copy_only=False) + 1)
                    codes = np.concatenate([np.zeros(1, np.uint64), word_codes(encoded.dictionary)]) | np.uint64(1)
                    # frequent words first, as small numbers take less space
                    often = np.argsort(-np.bincount(tokens, minlength=len(codes)), kind="stable")
                    place = np.empty_like(often)
                    place[often] = np.arange(len(often))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([own_use], pa.int32()), pa.array([len(tokens)]),
                         pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id")),
                         *[pa.array([_pack(x)], pa.binary()) for x in (np.diff(starts) + 1, codes[often], place[tokens])]],
                        ["slice", "use", "n", "ids", "sizes", "words", "tokens"])
                    number += 1

    return run


def _listed(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of a slice's words (odd) and pairs (even) in order, their counts, and the places of words and of tokens' pairs.

    Every text ends with an end mark, so the token before a text's first one is an end mark too.
    """
    codes = words[np.roll(tokens, 1)] * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    codes += words[tokens]
    codes *= np.uint64(0xD6E8FEB86659FD93)
    pairs, pair, times = np.unique(codes & ~np.uint64(1), return_inverse=True, return_counts=True)
    codes = np.concatenate([words, pairs])
    order = np.argsort(codes, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    counts = np.concatenate([np.bincount(tokens, minlength=len(words)), times])
    return codes[order], counts[order], place[:len(words)], place[len(words):][pair]


def _deal_codes(groups: int) -> Task:
    """Task that deals the codes of every slice out to ``groups`` equal ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, use, words, tokens in zip(*[batch.column(c) for c in ("slice", "use", "words", "tokens")]):
                codes, counts, _, _ = _listed(_unpack(words.as_py()), _unpack(tokens.as_py()).astype(np.int64))
                group, first = np.unique((codes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32), return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group.astype(np.int64)), pa.array([number.as_py()] * len(group)), pa.array([use.as_py()] * len(group), pa.int32()),
                     pa.array([_pack(np.diff(x, prepend=np.uint64(0))) for x in np.split(codes, first[1:])], pa.binary()),
                     pa.array([_pack(x) for x in np.split(counts, first[1:])], pa.binary())],
                    ["group", "slice", "use", "codes", "counts"])

    return run


def _add_counts(asked: pa.Table) -> pa.Table:
    """Counts over the corpus for every slice that lists codes of one group.

    The first row also has the group's number of words seen in training, and how often those that are not in the texts
    to fit occur in the texts set aside.
    """
    codes = [np.cumsum(_unpack(x), dtype=np.uint64) for x in asked.column("codes").to_pylist()]
    ends = np.cumsum([len(x) for x in codes])
    distinct, place = np.unique(np.concatenate(codes), return_inverse=True)
    use = np.repeat(asked.column("use").to_numpy(), [len(x) for x in codes])
    counts = np.concatenate([_unpack(x) for x in asked.column("counts").to_pylist()])
    fit, aside = (np.bincount(place, counts * (use == u), len(distinct)).astype(np.int64) for u in (FIT, ASIDE))
    word = distinct & np.uint64(1) == 1
    once = np.arange(len(codes)) == 0
    return pa.table({
        **{name: asked.column(name) for name in ("slice", "use", "group")},
        **{name: pa.array([_pack(x) for x in np.split(n[place], ends[:-1])], pa.binary()) for name, n in (("fit", fit), ("aside", aside))},
        "types": pa.array(once * np.count_nonzero(word & (fit + aside > 0))), "new": pa.array(once * aside[word & (fit == 0)].sum())})


def _token_counts(own: pa.Table, answers: pa.Table, columns: list[str]) -> Iterator[np.ndarray]:
    """How often each token's pair, the word before it and the word itself were seen, as the sum of ``columns``."""
    words, tokens = (_unpack(own.column(c)[0].as_py()) for c in ("words", "tokens"))
    tokens = tokens.astype(np.int64)
    _, _, word, pair = _listed(words, tokens)
    answers = answers.sort_by("group")
    seen = sum(np.concatenate([_unpack(x) for x in answers.column(c).to_pylist()]).astype(np.int64) for c in columns)
    return (seen[place] for place in (pair, word[np.roll(tokens, 1)], word[tokens]))


def estimates(pair: np.ndarray, before: np.ndarray, word: np.ndarray, tokens: int, new: float) -> np.ndarray:
    """Probability of words after the one before, and on their own, from their counts among ``tokens``.

    ``new`` is the share of words that are seen for the first time.
    """
    unknown = max(0.5, tokens * new)
    return np.stack([pair / np.maximum(before, 1), np.where(word > 0, word, unknown) / (tokens + unknown)])


def buckets(before: np.ndarray) -> np.ndarray:
    """Bucket of each count of the word before: its number of binary digits, 0 for none."""
    return np.floor(np.log2(before + 1)).astype(np.int64)


def learn_weights(bucket: np.ndarray, parts: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of the three estimates in each bucket that make the counted words most likely.

    ``parts`` has the three estimates of each word (a row per estimate), ``bucket`` tells how often the word before was
    seen.  Bucket 0 is for words before that were never seen: nothing is known to follow them.
    """
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        mixed = weights[bucket].T * parts
        mixed *= counts / np.maximum(mixed.sum(0), 1e-300)
        # one count for each estimate keeps buckets without data even
        found = np.stack([np.bincount(bucket, part, 64) + 1 for part in mixed], axis=1)
        weights = found / found.sum(1, keepdims=True)
    weights[0, 0] = 0
    return weights / weights.sum(1, keepdims=True)


def score_texts(docs: DataFrame, fold, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probabilities of every text under a model of the texts with a ``fold`` other than 0.

    ``fold`` is a column of whole numbers; texts of fold 1 set the mixing weights, a missing fold counts as 0.
    Returns ``id_col``, ``held_out`` (fold 0), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-0.1 estimate of single words) and ``score``.  A missing text is an end mark only.  Repeated
    rows are returned and counted repeatedly.  Without training texts every word is as likely as any other.  An empty
    table gives an empty result.  A text longer than a slice is a slice of its own.  Other columns of ``docs``
    are ignored, whatever their names.  Words and pairs are told apart by 63-bit hashes.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language-model")
    fold = F.coalesce(fold, F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.when(fold == 0, HELD_OUT).when(fold == 1, ASIDE).otherwise(FIT).alias("use"))
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(_slice_texts(SLICE_BYTES), f"slice long, use int, n long, ids array<{kind}>, sizes binary, words binary, tokens binary"
                    ).write.parquet(f"{folder}/slices")
    texts = spark.read.parquet(f"{folder}/slices")
    size = {row.use: row.n for row in texts.groupBy("use").agg(F.sum("n").alias("n")).collect()}
    groups = max(1, -(-sum(size.values()) // GROUP_WORDS))
    (texts.select("slice", "use", "words", "tokens")
     .mapInArrow(_deal_codes(groups), "group long, slice long, use int, codes binary, counts binary")
     .groupBy("group").applyInArrow(_add_counts, "slice long, use int, group long, fit binary, aside binary, types long, new long")
     .write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    seen = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("types", "new")]).first()

    # the unknown word is as common as new words were in the texts set aside
    fitted, aside = size.get(FIT, 0), size.get(ASIDE, 0)
    tokens, new = fitted + aside, (seen.new + 0.5) / (aside + 1)
    any_word = 1 / (max(seen.types, 1) + 1)  # the unknown word is one more

    def weigh(own: pa.Table, answers: pa.Table) -> pa.Table:
        """Tokens set aside by how often the word before was seen; those with nearly the same estimates are taken together."""
        pair, before, word = _token_counts(own, answers, ["fit"])
        parts = estimates(pair, before, word, fitted, new)
        step, own_step = np.round(4 * np.log2(parts + 1e-15)).astype(np.int64)
        cells = pa.table({"bucket": buckets(before), "step": step, "own_step": own_step, "after_pair": parts[0], "alone": parts[1]})
        cells = cells.group_by(["bucket", "step", "own_step"]).aggregate([("after_pair", "sum"), ("alone", "sum"), ("alone", "count")])
        return cells.select(["bucket", "step", "own_step", "after_pair_sum", "alone_sum", "alone_count"]).rename_columns(
            ["bucket", "step", "own_step", "after_pair", "alone", "n"])

    cells = (texts.where(F.col("use") == ASIDE).select("slice", "words", "tokens").groupBy("slice")
             .cogroup(counts.where(F.col("use") == ASIDE).select("slice", "group", "fit").groupBy("slice"))
             .applyInArrow(weigh, "bucket long, step long, own_step long, after_pair double, alone double, n long")
             .groupBy("bucket", "step", "own_step").agg(*[F.sum(c).alias(c) for c in ("after_pair", "alone", "n")]).toPandas())
    n = cells["n"].to_numpy(np.float64)
    weights = learn_weights(cells["bucket"].to_numpy(np.int64), np.stack(
        [cells["after_pair"].to_numpy(np.float64) / n, cells["alone"].to_numpy(np.float64) / n, np.full(len(n), any_word)]), n)

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        pair, before, word = _token_counts(own, answers, ["fit", "aside"])
        parts = np.vstack([estimates(pair, before, word, tokens, new), np.full(len(word), any_word)])
        sizes = _unpack(own.column("sizes")[0].as_py()).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return pa.table({
            id_col: own.column("ids")[0].values, "held_out": np.full(len(sizes), own.column("use")[0].as_py() == HELD_OUT),
            "n_tokens": sizes, "n_known": sums(word > 0, starts), "train_tokens": np.full(len(sizes), tokens),
            "base_score": sums(np.log10((word + 0.1) / (tokens + 0.1 * (seen.types + 1))), starts),
            "score": sums(np.log10((weights[buckets(before)].T * parts).sum(0)), starts)})

    return (texts.groupBy("slice").cogroup(counts.select("slice", "group", "fit", "aside").groupBy("slice"))
            .applyInArrow(score, f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))
