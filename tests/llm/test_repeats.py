import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from fretekit.llm import repeats
from fretekit.llm.repeats import anchor_runs, remove_repeats


def plain_removal(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for (i, _), t in zip(rows, texts):
        gone = set()
        for k in range(len(t) - length + 1):
            if times[t[k:k + length]] > 1:
                gone.update(range(k, k + length))
        kept = bytes(b for k, b in enumerate(t) if k not in gone)
        spans = sum(k in gone and k - 1 not in gone for k in range(len(t)))
        out.append((i or 0, len(t), len(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out)


def test_runs_hold_every_start_once_in_small_pieces(monkeypatch):
    data = np.frombuffer(" ".join(random.Random(1).choices(["ab", "c", "dd"], k=900)).encode(), np.uint8)
    whole = anchor_runs(data, 20)
    monkeypatch.setattr(repeats, "PIECE", 64)
    for _, _, at, n in (whole, anchor_runs(data, 20)):
        assert [k for a, m in zip(at.tolist(), n.tolist()) for k in range(a, a + m)] == list(range(len(data) - 19))
    by_text = {}
    for anchor, body, at, n in zip(*whole):  # equal text, equal fingerprints, and the other way round
        assert by_text.setdefault(bytes(data[at:at + n + 19]), (anchor, body)) == (anchor, body)
    assert len(set(by_text.values())) == len(by_text)


@pytest.mark.parametrize("length", [200, 20, 7])
def test_equals_comparison_of_all_strings(spark, length):
    rng = random.Random(length)
    words = ["the", "of", "né", "ab", "x"] if length > 50 else ["a", "b"]
    shared = [" ".join(rng.choices(words, k=length // 2)) for _ in range(6)]
    rows = [(None, None), (1, ""), (2, "a" * (length - 1)), (3, "a" * length), (4, "a" * (length + 9)), (5, "é, " * 300),
            (5, "é, " * 300), (6, shared[0]), (6, shared[0] + "tail")]
    for k in range(7, 70):
        text = " ".join(rng.choices(words, k=rng.randrange(length)))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            piece_of = rng.choice(shared)
            text = text[:at] + piece_of[rng.randrange(20):] + text[at:]
        rows.append((k, text))
    docs = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, kept binary")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in remove_repeats(docs, length=length).collect())
    assert got == plain_removal(rows, length)
    assert sum(r[2] for r in got) and remove_repeats(docs.limit(0)).count() == 0
