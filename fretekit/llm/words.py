"""Whitespace words of text columns, as Arrow and numpy arrays inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  A missing text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds the memory of a task whatever the batch size.
SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes at most, one row at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(size, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words start (one entry more than texts)."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = parts.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)
    return flat.filter(full), before[np.concatenate([[0], ends])]


def word_codes(words: pa.Array) -> np.ndarray:
    """A 64-bit code per word, the same in every task."""
    encoded = words.dictionary_encode()
    codes = pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return codes[encoded.indices.to_numpy(zero_copy_only=False)] if len(codes) else np.zeros(0, np.uint64)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit code of every run of ``width`` consecutive entries (runs may cross texts)."""
    count = max(0, len(codes) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += codes[k:k + count]
    return out


def inside(starts: np.ndarray, width: int) -> np.ndarray:
    """Positions of the windows of ``width`` words that lie inside one text."""
    total = int(starts[-1])
    first = np.zeros(total + 1, bool)
    first[starts[1:]] = True  # a text begins here, or the words end
    begins = np.concatenate([[0], np.cumsum(first[1:], dtype=np.int64)])  # texts ended up to and with word k
    count = max(0, total - width + 1)
    return np.flatnonzero(begins[width - 1:width - 1 + count] == begins[:count])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (one entry more than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return whole[starts[0]:starts[-1]], starts - starts[0]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each span between neighbouring ``starts``; 0 for an empty span."""
    before = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return before[starts[1:]] - before[starts[:-1]]
