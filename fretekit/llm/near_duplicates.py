"""Near-duplicate documents by SimHash, with ring-shaped candidate filtering.

A document's 64-bit fingerprint holds the majority bit of the hashes of its word
shingles.  Two fingerprints link at ``max_distance`` differing bits or fewer, and linked
fingerprints form components.

Candidates come from a ring of 16 four-bit segments.  If two fingerprints differ in ``t``
bits, some segment starts a chain in which the first ``l`` segments differ in at most
``l * t / 16`` bits, for every ``l``.  So the first segments of the chain are equal, and the
run after them holds one differing bit at most, so one half of that run is equal too.  The
equal segments are the join key; links are confirmed on the whole fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretekit.operators.graph import components
from fretekit.llm.words import slices
from fretekit.sources.sinks import shared_dir

SEGMENTS, SEGMENT_BITS = 16, 4
#: Fingerprints of one key that are compared with each other in one piece.
BLOCK = 512


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority bits of the 64-bit hashes of the lower-cased text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in spans]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[k:k + 65536], axis=1).sum(0, dtype=np.int64) for k in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            bits = [fingerprint(t, shingle_words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.array(bits, np.uint64).view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, bits long").withColumnRenamed("id", id_col)


def chain_keys(bits: str, max_distance: int) -> list:
    """Join keys of a fingerprint: two fingerprints within ``max_distance`` share one at least."""
    exact = max(n for n in range(SEGMENTS + 1) if n * max_distance < SEGMENTS)
    loose = max(n for n in range(SEGMENTS + 1) if n * max_distance < 2 * SEGMENTS)
    half = exact + (loose - exact) // 2
    keys = []
    for turn in range(SEGMENTS):
        shift = turn * SEGMENT_BITS
        ring = (F.shiftleft(bits, shift).bitwiseOR(F.shiftrightunsigned(bits, 64 - shift))
                if shift else F.col(bits))
        for k, (a, b) in enumerate(((exact, half), (half, loose))):
            equal = [*range(exact), *range(a, b)]
            mask = sum(15 << (60 - SEGMENT_BITS * s) for s in equal)
            keys.append(F.struct(F.lit(2 * turn + k).cast("byte").alias("chain"),
                                 ring.bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("key")))
    return keys


def _links(group: np.ndarray, bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Within groups of consecutive equal ``group`` values, link each entry to the first one it reaches."""
    left, right, at, step = [], [], np.arange(len(bits)), 1
    while len(at):
        at = at[at + step < len(bits)]
        at = at[group[at] == group[at + step]]
        close = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_distance]
        left.append(close)
        right.append(close + step)
        step += 1
    a, b = np.concatenate([[], *left]).astype(np.int64), np.concatenate([[], *right]).astype(np.int64)
    root = np.arange(len(bits))
    while len(a):
        new = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(bits)))
    return bits[moved], bits[root[moved]]


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Edges ``a``, ``b`` that connect distinct fingerprints (column ``bits``) as all links would.

    A key shared by many fingerprints is dealt out as pairs of blocks of about ``BLOCK``
    fingerprints.  Each piece returns one edge per fingerprint at most, not all its pairs.
    """
    keyed = prints.select("bits", F.explode(F.array(*chain_keys("bits", max_distance))).alias("c")).select("bits", "c.*")
    shared = (keyed.groupBy("chain", "key").agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    pieces = (keyed.join(shared, ["chain", "key"]).withColumn("own", own)
              .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
                  F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")))))
              .select(F.xxhash64("chain", "key", F.least("own", "other"), F.greatest("own", "other")).alias("piece"),
                      "bits"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = int(np.searchsorted(frame["piece"], frame["piece"].iloc[-1])) if len(frame) else 0
            rest = frame.iloc[last:]
            if last:
                yield edges(frame.iloc[:last])
        if rest is not None and len(rest):
            yield edges(rest)

    def edges(frame: pd.DataFrame) -> pd.DataFrame:
        a, b = _links(frame["piece"].to_numpy(), frame["bits"].to_numpy().view(np.uint64), max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    return pieces.repartition("piece").sortWithinPartitions("piece").mapInPandas(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are connected by small differences.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the component.  Missing and blank texts have
    fingerprint zero and are linked like any other; repeated rows are returned repeatedly;
    a row without an id takes part and gets its component's id, null if no member has one.
    Other columns are ignored.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    marked = simhash(docs, id_col, text_col, shingle_words).checkpoint()
    prints = marked.groupBy("bits").agg(F.min(id_col).alias("least")).checkpoint()
    roots = components(fingerprint_links(prints.select("bits"), max_distance))
    placed = (prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
              .withColumn("root", F.coalesce("root", "bits")))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """Rows of ``docs`` but for near duplicates: of each component, the smallest id stays.

    Rows that share an id are one document and stay or go together; rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    gone = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(docs.columns)
