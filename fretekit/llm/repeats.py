"""Remove long byte strings that occur more than once in a corpus.

All suffixes of all texts are compared on their first ``length`` bytes, without sorting them all.  Every
string of that length has an anchor: of the shorter strings inside it, the leftmost one with the smallest hash.
Equal strings have equal anchors at the same offset, so the anchors are a cover: only suffixes with a common
anchor, a bucket, need to be compared.  Neighbouring suffixes with one anchor form a run.

- Runs with equal anchor and equal text repeat as a whole.  Their fingerprints settle the tie, however long.
- Where a bucket holds runs with different text, one of each is taken apart into its suffixes, and these are
  compared by fingerprint.

Fingerprints are 64-bit hashes; anchors and runs are compared on two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fretekit.llm.words import slices, text_bytes

#: Bytes of an anchor string, at a string length of 200.  Longer ones give more anchors, shorter ones more
#: suffixes to take apart.
ANCHOR_SHARE = 0.5
#: Suffixes handled at once, so that the arrays stay in the processor's cache.
PIECE = 1 << 17
TABLES: dict[int, tuple] = {}
FACTOR = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte, and the powers of the hash's factor and of its inverse; made once in a task."""
    if count in TABLES:
        return TABLES[count]
    numbers = _mix(_mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR)))
    up, down = (np.full(count + 1, f, np.uint64) for f in (FACTOR, pow(FACTOR, -1, 2**64)))
    up[0] = down[0] = 1
    TABLES[count] = numbers, np.cumprod(up), np.cumprod(down)
    return TABLES[count]


class Hashes:
    """Hash of every substring of ``data``, from running sums."""

    def __init__(self, data: np.ndarray, most: int):
        numbers, up, self.down = _powers(most)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers[data] * up[:len(data)])])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, text hash, first start and number of starts of every run of one text."""
    short = max(1, int(length * ANCHOR_SHARE))
    out = []
    for begin in range(0, len(data) - length + 1, PIECE):
        part = data[begin:begin + PIECE + length - 1]
        hashes = Hashes(part, PIECE + length)
        codes = hashes.of(slice(0, len(part) - short + 1), slice(short, len(part) + 1))
        place = np.arange(len(codes), dtype=np.uint64)
        least, width, span = codes & ~np.uint64(0xFFFFFF) | place, 1, length - short + 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < span:
            least = np.minimum(least[:width - span], least[span - width:])
        anchor = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
        count = np.diff(np.concatenate([first, [len(anchor)]]))
        out.append((codes[anchor[first]], hashes.of(first, first + count - 1 + length), first + begin, count))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2


def _find_runs(length: int):
    """Task that lists the runs of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, starts = text_bytes(part.column("text"))
            keys, found = part.column("key").to_numpy().view(np.uint64), []
            for key, a, b in zip(keys, starts[:-1], starts[1:]):
                anchor, text, at, n = anchor_runs(data[a:b], length)
                twice = np.zeros(len(at), bool)
                if len(np.unique(anchor)) < len(anchor):
                    _, same, times = np.unique(anchor ^ _mix(text), return_inverse=True, return_counts=True)
                    twice = times[same] > 1
                    again = np.ones(len(at), bool)
                    again[np.unique(same, return_index=True)[1]] = False
                    # settled here; a code of its own keeps a line that fills a text from crowding one bucket
                    anchor = np.where(again, _mix(anchor + _mix(at.astype(np.uint64) + key)), anchor)
                found.append((np.full(len(at), key).view(np.int64), anchor.view(np.int64), text.view(np.int64), at, n, twice))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                             ["key", "anchor", "body", "at", "n", "twice"])

    return run


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """Each row's list as an array; a missing one is empty."""
    return [np.asarray(x or [], np.int64) for x in column.to_pylist()]


def _hash_suffixes(length: int):
    """Task that lists the suffixes of the runs to take apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, starts = text_bytes(part.column("text"))
            keys, found = part.column("key").to_numpy(), []
            for key, a, apart in zip(keys, starts[:-1], _lists(part.column("apart"))):
                for packed in apart.tolist():
                    at, n = packed >> 10, packed & 1023
                    hashes = Hashes(data[a + at:a + at + n - 1 + length], PIECE + length)
                    found.append((np.full(n, key), np.arange(at, at + n),
                                  hashes.of(slice(0, n), slice(length, length + n)).view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["key", "at", "suffix"])

    return run


def _cut(length: int):
    """Task that removes what is covered and describes the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, starts = text_bytes(part.column("text"))
            found = []
            for a, b, whole, single in zip(starts[:-1], starts[1:], _lists(part.column("whole")), _lists(part.column("single"))):
                text = data[a:b]
                removed = np.zeros(len(text) + 1, np.int64)
                if len(whole) or len(single):
                    np.add.at(removed, np.concatenate([whole >> 10, single]), 1)
                    np.add.at(removed, np.concatenate([(whole >> 10) + (whole & 1023) - 1, single]) + length, -1)
                gone = np.cumsum(removed[:-1]) > 0
                begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) and gone[0])
                found.append((len(text), int(gone.sum()), int(begins), hashlib.sha256(text[~gone].tobytes()).hexdigest(),
                              text[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *[pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(),) * 3 + (pa.string(), pa.binary()))]],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Returns one row per row of ``docs``: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches),
    ``kept_sha256`` and ``kept`` (the remaining bytes, which may end inside a character).  Strings do not cross
    documents and are judged on the input.  A missing text counts as empty.  Repeated rows are each other's copies.
    ``length`` is at most 1000.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    runs = rows.select("key", "text").mapInArrow(
        _find_runs(length), "key long, anchor long, body long, at long, n long, twice boolean")
    bucket = Window.partitionBy("anchor").orderBy("body")
    all_of_it = bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = (runs.select("key", F.expr("shiftleft(at, 10) | n").alias("run"), "anchor", "body", "twice")
              .withColumns({"before": F.lag("body").over(bucket), "after": F.lead("body").over(bucket),
                            "first": F.first("body").over(all_of_it), "last": F.last("body").over(all_of_it)})
              .select("key", "run", F.expr("twice or body <=> before or body <=> after").alias("whole"),
                      F.expr("first <> last and not body <=> before").alias("apart")).where("whole or apart"))
    marks = judged.groupBy("key").agg(F.collect_set(F.when(F.col("whole"), F.col("run"))).alias("whole"),
                                      F.collect_set(F.when(F.col("apart"), F.col("run"))).alias("apart"))
    placed = rows.repartition("key").join(marks, "key", "left").select("id", "key", "text", "whole", "apart")
    suffixes = placed.where("size(apart) > 0").mapInArrow(_hash_suffixes(length), "key long, at long, suffix long")
    single = (suffixes.withColumn("times", F.count("*").over(Window.partitionBy("suffix"))).where("times > 1")
              .groupBy("key").agg(F.collect_set("at").alias("single")))
    kind = rows.schema["id"].dataType.simpleString()
    return (placed.join(single, "key", "left").select("id", "text", "whole", "single")
            .mapInArrow(_cut(length), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_col))
