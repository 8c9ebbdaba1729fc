import random
import re

import xxhash

from fretekit.llm.near_duplicates import chain_keys, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from fretekit.operators.graph import components


def slow_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(
        c.lower() if c.isascii() else c for c in text or "")) if w]
    grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Smallest id reachable from each id over fingerprints at three differing bits or fewer."""
    least = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 3 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_fingerprint_matches_plain_definition():
    for text in (None, "", " \t", "One", "one two", "A b\x0bC  d\n\x1ce É f", "x " * 900, "ä ö ü ß É"):
        assert fingerprint(text) == slow_fingerprint(text)


def test_links_equal_all_pairs_comparison(spark):
    rng = random.Random(5)
    bits = {0, 2**64 - 1}
    for _ in range(60):  # walks of small steps, so components are chains longer than one link
        x = rng.getrandbits(64)
        for _ in range(12):
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5])):
                x ^= 1 << b
            bits.add(x)
    bits = sorted(bits)
    signed = [b - (b >> 63 << 64) for b in bits]
    edges = fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits long"))
    root = {r.node: r.root for r in components(edges).collect()}
    got = {}
    for k, s in enumerate(signed):
        got.setdefault(root.get(s, s), set()).add(k)
    want = {}
    for k, r in slow_groups(list(enumerate(bits))).items():
        want.setdefault(r, set()).add(k)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("fretekit.llm.near_duplicates.BLOCK", 8)
    rows = [((1 << a) | (1 << b),) for a in range(30) for b in range(a)]
    found = components(fingerprint_links(spark.createDataFrame(rows, "bits long"), 2)).collect()
    assert len(found) == len(rows) and {r.root for r in found} == {3}


def test_documents_in_groups_and_odd_rows(spark):
    base = [f"w{k}" for k in range(300)]
    rows = [(7, " ".join(base), 1), (3, " ".join(base).upper(), 2), (9, " ".join(base) + " tail", 3),
            (4, "quite another text with its own words", 4), (5, None, 5), (6, "", 6), (4, "quite another text with its own words", 4),
            (None, "no id at all here", 7), (11, "x" * 300_000, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    ids = {r.doc_id: r.component_id for r in found}
    prints = [(i, slow_fingerprint(t)) for i, t, _ in rows if i is not None]
    assert {i: c for i, c in ids.items() if i is not None} == slow_groups(prints)
    assert {r.doc_id: r.fingerprint for r in found}[5] == "0" * 16 and ids[6] == 5 and ids[None] is None
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 4, 5, 11]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_every_close_pair_shares_a_key(spark):
    rng = random.Random(2)
    pairs = []
    for _ in range(400):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 3):
            b ^= 1 << bit
        pairs.append((a - (a >> 63 << 64), b - (b >> 63 << 64)))
    from pyspark.sql import functions as F

    frame = spark.createDataFrame(pairs, "a long, b long")
    shared = F.arrays_overlap(F.array(*chain_keys("a", 3)), F.array(*chain_keys("b", 3)))
    assert frame.where(~shared).count() == 0
