"""Mine phrases whose words stand together more often than their parts would by chance.

Phrases are counted by fingerprints.  Running sums of a polynomial over the words of a text give the hash of any run of
words with one subtraction, so no phrase is written out while it may still turn out to be rare:

1. Fingerprints of words and pairs are counted; those that occur often enough set a bit each in a filter.
2. The same is done for longer phrases, as far as all pairs inside them passed the filter.
3. What passes both filters is written out as text and counted once more, by the text itself.  Each fingerprint of a
   slice of text points to its first occurrence, and all others are compared with the words there, so phrases
   whose fingerprints collide are told apart.

Filters have a fixed size, so they may let rare phrases through to the last count, but never hold back a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fretekit.llm.words import slices, text_bytes, word_codes
from fretekit.sources.sinks import run_folder

FACTOR = 0x9E3779B97F4A7C15
#: Text bytes whose phrases are found at once, and phrases that a task counts before it sends them on.
SLICE_BYTES, BATCH = 2 << 20, 1 << 21
#: Text bytes whose fingerprints one task gathers, and the filters' least size as a power of two.
BUCKET_BYTES, FILTER_BITS = 16 << 20, 27
#: Join keys for phrases that begin or end with the same word.
SPREAD = 16
#: What each byte is: part of a word (0), between words (1) or between pieces (2).
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]], KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
POWERS: dict[str, np.ndarray] = {}


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


BYTES = _mix(_mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR)))


class Fingerprints:
    """Hash of any run of ``codes``, from running sums of a polynomial."""

    def __init__(self, codes: np.ndarray):
        if len(POWERS.get("up", ())) < len(codes) + 1:  # kept for the next slice
            for name, base in (("up", FACTOR), ("down", pow(FACTOR, -1, 2**64))):
                factors = np.full(len(codes) + 1, base, np.uint64)
                factors[0] = 1
                POWERS[name] = np.cumprod(factors)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * POWERS["up"][:len(codes)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * POWERS["down"][start])


class Words:
    """Words of a slice of texts: where they are, the pieces they belong to, and the phrases they form."""

    def __init__(self, part: pa.RecordBatch):
        data, texts = text_bytes(part.column("text"))
        data, kinds = LOWER[data], KINDS[data]
        first = np.zeros(len(data) + 1, bool)
        first[texts] = True
        word = np.concatenate([kinds == 0, [False]])
        self.begin = np.flatnonzero(word[:-1] & (first[:-1] | ~np.concatenate([[False], word[:-2]])))
        self.end = np.flatnonzero(word[:-1] & (first[1:] | ~word[1:])) + 1
        self.data = data
        self.piece = np.cumsum((kinds == 2).astype(np.int32) + first[:-1])[self.begin]
        self.text = np.searchsorted(texts, self.begin, "right") - 1
        self.langs = part.column("lang")
        self.codes = Fingerprints(BYTES[data]).of(self.begin, self.end)
        self.runs = Fingerprints(self.codes)
        self.seed = word_codes(self.langs)[self.text]

    def phrases(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of all phrases of so many words inside one piece, apart for each language."""
        count = max(0, len(self.begin) - words + 1)
        at = np.flatnonzero(self.piece[words - 1:words - 1 + count] == self.piece[:count])
        return at, _mix(self.runs.of(at, at + words) ^ self.seed[at] + np.uint64(words))

    def likely(self, words: int, known: Filters) -> tuple[np.ndarray, np.ndarray]:
        """Those phrases that may be frequent, as far as ``known`` tells."""
        at, codes = self.phrases(words)
        if words > 2 and known.pairs is not None:
            starts, pairs = self.phrases(2)
            good = np.zeros(len(self.begin), np.int8)
            good[starts[_has(known.pairs, pairs)]] = 1
            inside = np.concatenate([[0], np.cumsum(good, dtype=np.int64)])
            keep = inside[at + words - 1] - inside[at] == words - 1
            at, codes = at[keep], codes[keep]
        own = known.pairs if words < 3 else known.longer
        if own is not None:
            keep = _has(own, codes)
            at, codes = at[keep], codes[keep]
        return at, codes


class Filters:
    """Bits of frequent fingerprints: of words and pairs, and of longer phrases; None before they are known."""

    pairs: np.ndarray | None = None
    longer: np.ndarray | None = None


def _has(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _count(sizes: range, known: Filters, bucket_bits: int):
    """Task that counts fingerprints and sends them on in buckets, sorted."""

    def packed(codes: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(codes), return_counts=True)
        edges = np.searchsorted(found, np.arange(1 << bucket_bits, dtype=np.uint64) << np.uint64(64 - bucket_bits))
        edges = np.append(edges, len(found))
        cells = [pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * a.itemsize).astype(np.int32)), pa.py_buffer(a)])
                 for a in (found, counts.astype(np.uint32))]
        full = pa.array(np.diff(edges) > 0)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(edges) - 1)), *cells], ["bucket", "codes", "counts"]).filter(full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part)
            held += [words.likely(n, known)[1] for n in sizes]
            if sum(map(len, held)) >= BATCH:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return run


def _frequent_bits(least: int, bucket_bits: int, filter_bits: int):
    """Task that adds up the counts of a bucket and gives its part of the filter."""

    def run(rows: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32)
        order = np.argsort(codes)
        codes = codes[order]
        starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        often = codes[starts][np.add.reduceat(counts[order], starts, dtype=np.int64) >= least]
        own = np.zeros(1 << (filter_bits - bucket_bits), np.uint8)
        own[(often >> np.uint64(64 - filter_bits)) & np.uint64(len(own) - 1)] = 1
        return pa.table({"bucket": rows["bucket"].slice(0, 1), "bits": [np.packbits(own, bitorder="little").tobytes()]})

    return run


def _filter(rows: DataFrame, sizes: range, known: Filters, least: int, bucket_bits: int) -> np.ndarray:
    """Bits of the fingerprints that occur ``least`` times or more."""
    filter_bits = max(FILTER_BITS, bucket_bits + 3)
    parts = (rows.mapInArrow(_count(sizes, known, bucket_bits), "bucket long, codes binary, counts binary")
             .groupBy("bucket").applyInArrow(_frequent_bits(least, bucket_bits, filter_bits), "bucket long, bits binary"))
    bits = np.zeros((1 << bucket_bits, 1 << (filter_bits - bucket_bits - 3)), np.uint8)
    for row in parts.toLocalIterator():
        bits[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _write_out(sizes: range, known: Filters):
    """Task that writes out the phrases that passed the filters, with their counts; words of a language count as size 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part)
            length = words.end - words.begin
            # the words again, with one blank behind each
            begin = np.concatenate([[0], np.cumsum(length + 1)])
            tidy = np.full(begin[-1], 32, np.uint8)
            tidy[np.arange(length.sum()) + np.repeat(np.arange(len(length)), length)] = words.data[
                np.arange(length.sum()) + np.repeat(words.begin - np.cumsum(length) + length, length)]
            number = pa.Array.from_buffers(pa.string(), len(length), [
                None, pa.py_buffer(begin.astype(np.int32)), pa.py_buffer(tidy)]).dictionary_encode().indices.to_numpy()
            total = np.bincount(words.text, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([words.langs, pa.array(np.zeros(part.num_rows, np.int32)), pa.array([""] * part.num_rows),
                                              pa.array(total)], ["lang", "size", "phrase", "n"])
            for size in sizes:
                at, codes = words.likely(size, known)
                _, first, same, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
                pointer = at[first]
                differs = np.zeros(len(at), bool)
                for k in range(size):
                    differs |= number[at + k] != number[pointer[same] + k]
                if differs.any():  # colliding phrases are sent on one by one
                    counts = counts - np.bincount(same[differs], minlength=len(counts))
                    pointer, counts = np.concatenate([pointer, at[differs]]), np.concatenate([counts, np.ones(differs.sum(), np.int64)])
                wide = begin[pointer + size] - 1 - begin[pointer]
                ends = np.concatenate([[0], np.cumsum(wide)])
                text = tidy[np.arange(ends[-1]) + np.repeat(begin[pointer] - ends[:-1], wide)]
                yield pa.RecordBatch.from_arrays(
                    [words.langs.take(pa.array(words.text[pointer])), pa.array(np.full(len(pointer), size, np.int32)),
                     pa.Array.from_buffers(pa.string(), len(pointer), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)]),
                     pa.array(counts)], ["lang", "size", "phrase", "n"])

    return run


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, most_words: int = 5) -> DataFrame:
    """Phrases of up to ``most_words`` words that a language has ``least`` times or more: ``lang``, ``size``, ``phrase``, ``n``.

    One more row per language, of size 0, has the number of all its words.
    """
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bucket_bits, known = max(6, (size // BUCKET_BYTES).bit_length()), Filters()
    known.pairs = _filter(rows, range(1, min(2, most_words) + 1), known, least, bucket_bits)
    if most_words > 2:
        known.longer = _filter(rows, range(3, most_words + 1), known, least, bucket_bits)
    found = rows.mapInArrow(_write_out(range(1, most_words + 1), known), "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def _words(phrase: str | Column) -> Column:
    return F.split(phrase, " ")


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, most_words: int = 5,
                      share: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language by how much more often they occur than their parts suggest.

    Texts are lower-cased (A to Z only) and split at ``.,;:!?`` and line ends into pieces, and these at blanks into words.  Candidates are
    phrases of two to ``most_words`` words inside a piece that occur ``least`` times or more.  A cut after the first ``k``
    words leaves parts that occur ``l`` and ``r`` times; among ``n`` words, the candidate's ``a`` occurrences give the
    score ``1000 * a * n / (l * r)``, rounded down.  The lowest-scoring cut counts, the first one among equals.
    Candidates are dropped if a longer one around them has ``share`` per cent of their occurrences or more.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, by falling score, then ``a``, then by phrase.
    Missing texts have no words, documents without a language share the language ``und``, repeated rows count
    repeatedly, and other columns do not matter.  A text is held in memory as a whole, with some 50 bytes for each of its own.
    """
    path = run_folder(docs.sparkSession, "phrases")
    frequent_phrases(docs, text_col, lang_col, least, most_words).write.parquet(path)
    phrases = docs.sparkSession.read.parquet(path)
    words = _words("phrase")
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a")

    # single words are parts of many phrases, so their counts are spread over several keys
    counts = phrases.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("often"), F.explode(
        F.sequence(F.lit(0), F.when(F.col("size") == 1, SPREAD - 1).otherwise(0))).alias("key"))
    spread = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)).cast("int")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    for name, part, length in (("l", F.slice(words, 1, F.col("k")), F.col("k")),
                               ("r", F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), F.col("size") - F.col("k"))):
        key = F.when(length == 1, spread).otherwise(0)
        cuts = (cuts.withColumns({"part": F.array_join(part, " "), "key": key}).join(counts, ["lang", "part", "key"])
                .withColumnRenamed("often", name).drop("part", "key"))
    total = phrases.where("size = 0").select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("key"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.withColumn("key", spread).join(total, ["lang", "key"]).withColumns({f"_{c}": x for c, x in exact.items()}).withColumn(
        "score", F.expr("(1000 * _a * _n) div (_l * _r)"))
    scored = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

    inner = candidates.where("size > 2").withColumn("part", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: F.array_join(F.slice(words, at, n), " "))))))
    longer = inner.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("around"))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("a"))).drop("around"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD * 4))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
