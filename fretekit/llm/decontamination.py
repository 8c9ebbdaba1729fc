"""Find benchmark passages inside documents.

For every benchmark item, windows of the item's own length slide over a document.  A window's
64-bit SimHash is looked up in a multi-index of the items' fingerprints: the fingerprint is cut
into eight blocks, and within ``radius`` differing bits at least one block differs in an eighth of
them or fewer, so no fingerprint within the radius is missed.  Candidates count as contamination
when the weighted similarity of their word shingles (weights are repetitions) reaches the threshold.

A window can only reach the threshold if it shares a shingle with an item, so windows elsewhere in
the document are not fingerprinted.

A document with fewer words than an item is compared with it as a whole, without fingerprints.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretekit.llm.words import inside, slices, split_words, window_codes, word_codes

SHINGLE_WORDS = 5
#: Benchmark items held in memory at once; a larger benchmark takes several passes over the documents.
ITEMS_PER_PASS = 20_000
BLOCKS = 8


def normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words without case and outer punctuation, and where each text's words start."""
    words, starts = split_words(texts)
    encoded = words.dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), characters=".,;:!?\"'()[]{}")
    codes = word_codes(plain)
    return codes[encoded.indices.to_numpy(zero_copy_only=False)] if len(codes) else codes, starts


def _lanes() -> np.ndarray:
    """For each byte, its eight bits as eight one-byte counters in one 64-bit number."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    return np.ascontiguousarray(bits).view(np.uint64)[:, 0]


def running_counts(codes: np.ndarray) -> np.ndarray:
    """For each of the codes' bytes, running sums of its bits' counters."""
    lanes, parts = _lanes(), codes.view(np.uint8).reshape(-1, BLOCKS)
    out = np.zeros((BLOCKS, len(codes) + 1), np.uint64)
    for block in range(BLOCKS):
        np.cumsum(lanes[parts[:, block]], out=out[block, 1:])
    return out


def window_prints(counts: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """SimHash, as eight bytes a row, of the ``width`` words from each position in ``at``."""
    ones = np.zeros((len(at), 64), np.uint8 if width < 256 else np.int64)
    for first in range(0, width, 255):  # a counter holds up to 255; differences are right although the sums overflow
        end = min(width, first + 255)
        for block in range(BLOCKS):
            span = counts[block, at + end] - counts[block, at + first]
            ones[:, block * 8:block * 8 + 8] += span[:, None].view(np.uint8)
    return np.packbits(ones > width // 2, axis=1)


@dataclass
class _Length:
    """Up to 64 items of one length: their fingerprints, shingle counts, and a bit set of items per block value."""

    words: int
    items: list[int]
    prints: np.ndarray
    shingles: list[Counter]
    blocks: np.ndarray


class Benchmark:
    """Index over benchmark texts."""

    def __init__(self, ids: list, texts: list[str | None], radius: int, similarity: float):
        self.ids, self.radius, self.similarity = ids, radius, similarity
        codes, starts = normal_words(pa.array(texts, pa.string()))
        counts = running_counts(codes)
        by_length = defaultdict(list)
        for k, n in enumerate(np.diff(starts).tolist()):
            if n:
                by_length[n].append(k)
        self.seeds: dict[int, np.ndarray] = {}
        self.lengths: list[_Length] = []
        seeds = defaultdict(list)
        near = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= radius // BLOCKS
        for n, own in sorted(by_length.items()):
            width = min(SHINGLE_WORDS, n)
            for group in (own[k:k + 64] for k in range(0, len(own), 64)):
                grams = [window_codes(codes[starts[k]:starts[k + 1]], width) for k in group]
                seeds[width] += grams
                prints = window_prints(counts, starts[group], n)
                blocks = np.zeros((BLOCKS, 256), np.uint64)
                for bit, row in enumerate(prints):
                    for b in range(BLOCKS):
                        blocks[b] |= near[row[b]].astype(np.uint64) << np.uint64(bit)
                self.lengths.append(_Length(n, group, prints, [Counter(g.tolist()) for g in grams], blocks))
        self.seeds = {width: np.unique(np.concatenate(grams)) for width, grams in seeds.items()}
        self.shingles = {item: own for length in self.lengths for item, own in zip(length.items, length.shingles)}
        # every shingle of the items of several shingles, and the item that holds it
        longer = [(np.fromiter(own, np.uint64, len(own)), np.full(len(own), item)) for item, own in self.shingles.items() if own.total() > 1]
        grams, holders = (np.concatenate(x) for x in zip(*longer)) if longer else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        order = np.argsort(grams, kind="stable")
        self.grams, self.holders = grams[order], holders[order]

    def search(self, texts: pa.Array) -> list[tuple[int, object, int, int, float]]:
        """Best match of each item in each text: text position, item id, first word, words, similarity."""
        codes, starts = normal_words(texts)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        counts = None
        for width, seeds in self.seeds.items():
            grams = window_codes(codes, width)
            rough = np.zeros(1 << 16, bool)
            rough[seeds >> np.uint64(48)] = True
            hits = np.flatnonzero(rough[grams >> np.uint64(48)])
            hits = hits[np.isin(grams[hits], seeds)]
            hits = hits[np.isin(hits, inside(starts, width))] if len(hits) else hits
            if not len(hits):
                continue
            if width == SHINGLE_WORDS:
                self._short_texts(starts, grams, hits, best)
            counts = running_counts(codes) if counts is None else counts
            for length in self.lengths:
                if min(SHINGLE_WORDS, length.words) == width:
                    self._windows(counts, starts, grams, hits, length, width, best)
        return [(text, self.ids[item], at - int(starts[text]), words, score)
                for (text, item), (score, at, words) in best.items()]

    def _short_texts(self, starts, grams, hits, best) -> None:
        """Compare texts as a whole with the items that have more words."""
        size = np.diff(starts)
        shared = np.bincount(np.searchsorted(starts, hits, "right") - 1, minlength=len(size))
        enough = (shared > 0) & (shared >= self.similarity * (size - SHINGLE_WORDS + 1)) & (size < self.lengths[-1].words)
        for text in np.flatnonzero(enough).tolist():
            own = Counter(grams[starts[text]:starts[text + 1] - SHINGLE_WORDS + 1].tolist())
            total, kinds = own.total(), np.fromiter(own, np.uint64, len(own))
            low, high = np.searchsorted(self.grams, kinds), np.searchsorted(self.grams, kinds, "right")
            for item in np.unique(np.concatenate([self.holders[a:b] for a, b in zip(low, high)])).tolist():
                wanted = self.shingles[item]
                if total < wanted.total() and total >= self.similarity * wanted.total():
                    common = (own & wanted).total()
                    score = common / (total + wanted.total() - common)
                    if score >= self.similarity:
                        best[text, item] = score, int(starts[text]), int(size[text])

    def _windows(self, counts, starts, grams, hits, length, width, best) -> None:
        n = length.words
        text = np.searchsorted(starts, hits, "right") - 1
        low, high = np.maximum(hits - n + width, starts[text]), np.minimum(hits, starts[text + 1] - n)
        low, high = low[high >= low], high[high >= low]
        if not len(low):
            return
        # windows that hold a hit, each once: hits ascend, and so do both ends of their windows
        low = np.maximum(low, np.concatenate([[0], high[:-1] + 1]))
        size = np.maximum(high - low + 1, 0)
        at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        prints = window_prints(counts, at, n)
        found = np.zeros(len(at), np.uint64)
        for b in range(BLOCKS):
            found |= length.blocks[b][prints[:, b]]
        for bit, item in enumerate(length.items):
            rows = np.flatnonzero(found >> np.uint64(bit) & np.uint64(1))
            apart = np.bitwise_count(prints[rows] ^ length.prints[bit]).sum(1)
            for row in rows[apart <= self.radius].tolist():
                start = int(at[row])
                own, wanted = Counter(grams[start:start + n - width + 1].tolist()), length.shingles[bit]
                common = (own & wanted).total()
                score = common / (own.total() + wanted.total() - common)
                key = int(np.searchsorted(starts, start, "right")) - 1, item
                if score >= self.similarity and (key not in best or (-score, start) < (-best[key][0], best[key][1])):
                    best[key] = score, start, n


def _benchmarks(items: DataFrame, item_id: str, item_text: str, radius: int, similarity: float) -> Iterator[Benchmark]:
    """The benchmark in pieces of bounded size."""
    items = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    pieces = items.count() // ITEMS_PER_PASS + 1
    for piece in range(pieces):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(pieces)) == piece).sort("id", "text").collect()
        yield Benchmark([r.id for r in rows], [r.text for r in rows], radius, similarity)


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", radius: int = 15,
                  similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item whose text it contains.

    Returns ``id_col``, ``item_id``, ``first_word`` and ``n_words`` (the best window, the earliest of
    equals; the whole text where it has fewer words than the item) and ``similarity``.  Texts without words match nothing, items without words are ignored,
    repeated rows are reported repeatedly, ids may be missing, other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    doc_type, item_type = (x.dataType.simpleString() for x in (rows.schema["id"], items.schema[item_id]))
    found = None
    for benchmark in _benchmarks(items, item_id, item_text, radius, similarity):

        def run(batches: Iterator[pa.RecordBatch], benchmark: Benchmark = benchmark) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                hits = benchmark.search(part.column("text"))
                if hits:
                    text, item, first, words, score = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(text)), pa.array(item), pa.array(first, pa.int64()),
                         pa.array(words, pa.int64()), pa.array(score, pa.float64())],
                        ["id", "item", "first_word", "n_words", "similarity"])

        hits = rows.mapInArrow(run, f"id {doc_type}, item {item_type}, first_word long, n_words long, similarity double")
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnsRenamed({"id": id_col, "item": item_id})


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                      item_text: str = "text", radius: int = 15, similarity: float = 0.8) -> DataFrame:
    """Rows of ``docs`` that contain no benchmark passage, unchanged and without a shuffle."""
    for benchmark in _benchmarks(items, item_id, item_text, radius, similarity):

        def run(batches: Iterator[pa.RecordBatch], benchmark: Benchmark = benchmark) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, text_col):
                clean = np.ones(part.num_rows, bool)
                clean[[hit[0] for hit in benchmark.search(part.column(text_col))]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
