import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fretekit.llm import collocations
from fretekit.llm.collocations import mine_collocations


def plain_collocations(rows, least, most_words=5, share=100, top=2000):
    often, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, most_words + 1):
                often[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in often.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p in found for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * found[p] >= share * f[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in hidden:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["the", "The", "é", "ab", "a", "b", "x-1", "K", "𝒳", "long" * 20]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; ", "\x0b"]
    made = [(rng.choice(["en", "en", "de", None, ""]), "".join(rng.choice(words[:rng.randrange(2, 11)]) + rng.choice(gaps)
             for _ in range(rng.randrange(120)))) for _ in range(300)]
    return made + [("en", None), (None, ""), ("en", "new york city hall " * 3000), ("fr", "word"), made[0], made[0], ("und", "the b the b")]


@pytest.mark.parametrize("least, share, top", [(20, 100, 2000), (5, 60, 7)])
def test_phrases_equal_plain_counts(spark, monkeypatch, rows, least, share, top):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 5000)
    monkeypatch.setattr(collocations, "BATCH", 3000)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = mine_collocations(docs, least=least, share=share, top=top).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, least, share=share, top=top)
    assert len(got) > 20 and mine_collocations(docs.limit(0)).count() == 0


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch, rows):
    # a hash that has a few values only
    monkeypatch.setattr(collocations.Fingerprints, "of", lambda self, start, end: (
        (self.sums[end] - self.sums[start]) * collocations.POWERS["down"][start]) << np.uint64(61))
    docs = spark.createDataFrame(rows[:60], "lang string, text string")
    assert sorted(map(tuple, mine_collocations(docs, least=10).collect())) == plain_collocations(rows[:60], 10)
