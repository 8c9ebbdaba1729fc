import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fretekit.llm import interpolation
from fretekit.llm.interpolation import buckets, estimates, learn_weights, score_texts


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w] + [None]


@pytest.mark.parametrize("size", [3_000_000, 700])
def test_base_equals_definition_and_mixture_fits_better(spark, monkeypatch, size):
    monkeypatch.setattr(interpolation, "GROUP_WORDS", size)
    monkeypatch.setattr(interpolation, "SLICE_BYTES", size)
    rng = random.Random(4)
    sounds = ["Th", "er", "on", "an", "ré", "in"]
    rows = [(k, " ".join("".join(rng.choices(sounds, k=rng.choice([1, 2, 5]))) for _ in range(rng.randrange(60)))) for k in range(400)]
    rows += [(1000, None), (1001, ""), (None, "The on"), (1010, "é" * 50_000 + " x"), (11, rows[11][1])]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, score double")
    got = score_texts(docs, F.col("doc_id") % 10).collect()
    seen = Counter(t for i, text in rows if i is not None and i % 10 for t in tokens(text))
    total = seen.total()
    want = []
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1))) for t in own)
        want.append((i or 0, i is None or i % 10 == 0, len(own), sum(seen[t] > 0 for t in own), total, pytest.approx(base)))
    assert sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got) == sorted(want, key=lambda w: w[:3])
    assert all(-1e7 < r.score < 0 for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 1000]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(0, "ab c"), (10, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 10).collect()}
    assert got[0].train_tokens == got[0].n_known == 0 and got[0].base_score == 0 and got[0].score < got[10].score < 0.1
    assert score_texts(docs.limit(0), F.lit(1)).count() == 0


def test_scores_follow_counts_in_many_slices_and_groups(spark, monkeypatch):
    monkeypatch.setattr(interpolation, "GROUP_WORDS", 4)
    monkeypatch.setattr(interpolation, "SLICE_BYTES", 3)
    rows = [(k + 1, t) for k, t in enumerate(["a b a c", "a b b d e", "c a b", "b a f g", "a b a b", "d a"])]
    words = ["b", "c", "g", "unseen"]
    rows += [(100 + 10 * k, f"a {w}") for k, w in enumerate(words)] + [(200, "a unseen2"), (210, "A  B")]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10).collect()}
    assert got[100] > got[110] > got[120] and got[130] == got[200] and got[100] == got[210]


def test_weights_follow_the_texts_set_aside():
    rng = np.random.default_rng(1)
    chance = rng.dirichlet(np.ones(6) * 0.3, 6)  # what follows depends on the word before
    fit, aside, new = (np.stack([rng.multinomial(n, p) for p in chance]).astype(float) for n in (400, 60, 60))
    before, after = np.nonzero(aside)
    bucket = np.log2(fit.sum(1) + 1).astype(int)
    follows, own = fit / fit.sum(1, keepdims=True), fit.sum(0) / fit.sum()

    def held_out(weights):
        mixed = weights[bucket, :1] * follows + weights[bucket, 1:2] * own + weights[bucket, 2:] / 6
        assert mixed.sum(1) == pytest.approx(np.ones(6))
        return (new * np.log(mixed)).sum()

    parts = np.stack([follows[before, after], own[after], np.full(len(after), 1 / 6)])
    learned, even = (learn_weights(bucket[before], parts, aside[before, after], rounds=n) for n in (30, 0))
    assert held_out(learned) > held_out(even) and (learned[bucket, 0] > 0.8).all()


@pytest.mark.parametrize("size", [3_000_000, 500])
def test_mixed_score_equals_a_plain_count(spark, monkeypatch, size):
    monkeypatch.setattr(interpolation, "GROUP_WORDS", size)
    monkeypatch.setattr(interpolation, "SLICE_BYTES", size)
    rng = random.Random(8)
    rows = [(k, " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(1, 40)))) for k in range(300)]
    rows += [(300, None), (301, ""), (302, "w1 w1 w1")]
    fit, aside, both = Counter(), Counter(), Counter()
    for k, text in rows:
        own = [None, *tokens(text)]
        for counts in [both, aside if k % 10 == 1 else fit] if k % 10 else []:
            counts.update(own[1:])
            counts.update(zip(own, own[1:]))

    def words(counts):
        return {w: n for w, n in counts.items() if not isinstance(w, tuple)}

    total, types = sum(words(both).values()), len(words(both))
    new = (sum(n for w, n in words(aside).items() if not fit[w]) + 0.5) / (sum(words(aside).values()) + 1)

    def parts(counts, pairs):
        """Bucket and the three estimates of each pair."""
        pair, before, word = np.array([[counts[p], counts[p[0]], counts[p[1]]] for p in pairs]).T
        return buckets(before), np.vstack([estimates(pair, before, word, sum(words(counts).values()), new), np.full(len(pairs), 1 / (types + 1))])

    pairs = [p for p in aside if isinstance(p, tuple)]
    weights = learn_weights(*parts(fit, pairs), np.array([aside[p] for p in pairs], float))
    for row in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10).collect():
        own = [None, *tokens(dict(rows)[row.doc_id])]
        bucket, three = parts(both, list(zip(own, own[1:])))
        # weights are learned from estimates rounded to quarters of a power of two
        assert row.score == pytest.approx(np.log10((weights[bucket].T * three).sum(0)).sum(), rel=2e-3)


@pytest.mark.parametrize("frequent", [1_000_000, 100])
def test_rare_words_have_pairs_of_their_own(spark, monkeypatch, frequent):
    monkeypatch.setattr(interpolation, "GROUP_WORDS", frequent)
    # 1500 words, all equally common; each is followed by one partner only
    rows = [(10 * k + fold, f"left{k} right{k}") for k in range(1500) for fold in (1, 2, 3)]
    rows += [(10 * k, f"left{k} right{k}") for k in range(0, 1500, 100)] + [(10 * k, f"left{k} right{k + 1}") for k in range(50, 1500, 100)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10).collect()}
    assert min(got[10 * k] for k in range(0, 1500, 100)) > max(got[10 * k] for k in range(50, 1500, 100)) + 2
