import random
from collections import Counter

from fretekit.llm import decontamination
from fretekit.llm.decontamination import drop_contaminated, find_passages


def plain_search(text, item):
    """Best similarity of the item to any window of its length or to a shorter text, from the definition."""
    def words(t):
        return [w.lower().strip(".,;:!?\"'()[]{}") for w in (t or "").split()]

    def grams(w):
        n = min(5, len(w))
        return Counter(tuple(w[k:k + n]) for k in range(len(w) - n + 1))

    doc, own = words(text), words(item)
    best = 0.0
    for k in range(max(1, len(doc) - len(own) + 1) if own and doc else 0):
        a, b = grams(doc[k:k + len(own)]), grams(own)
        best = max(best, (a & b).total() / (a | b).total())
    return best


def made_up_case(rng):
    items = [(k, " ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 16, 30, 58])))) for k in range(40)]
    docs = []
    for k in range(120):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(0, 150))]
        if k % 3 == 0:
            part = rng.choice(items)[1].split()
            if k % 2 and len(part) > 50:
                part[0] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() + "," for w in part]
        docs.append((k, " ".join(words)))
    for k, (_, text) in enumerate(items):  # items without their last or first words
        words = text.split()
        docs += [(200 + k, " ".join(words[:-rng.randrange(1, 10)])), (300 + k, " ".join(words[rng.randrange(1, 5):]))]
    return docs, items


def test_matches_equal_a_scan_of_all_windows(spark, monkeypatch):
    docs, items = made_up_case(random.Random(4))
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 15)  # several passes
    d = spark.createDataFrame(docs, "doc_id long, text string")
    i = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in find_passages(d, i).collect()}
    want = {(a, b): round(s, 9) for a, t in docs for b, u in items if (s := plain_search(t, u)) >= 0.8}
    assert got == want and len(want) >= 40
    assert {r.doc_id for r in drop_contaminated(d, i).collect()} == {a for a, _ in docs} - {a for a, _ in want}


def test_odd_rows(spark):
    item = " ".join(f"q{k}" for k in range(20))
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, "one two")], "item_id long, text string")
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, item, 0.5), (4, "x " * 200_000 + item, 0.5),
                                  (4, "x " * 200_000 + item, 0.5), (5, "one", 0.5), (6, "zero One two", 0.5)],
                                 "doc_id long, text string, similarity double")
    got = sorted((r.doc_id or 0, r.item_id or 0, r.first_word) for r in find_passages(docs, items).collect())
    assert got == [(0, 1, 0)] + [(4, 1, 200_000)] * 2 + [(6, 0, 1)]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 5]
    assert find_passages(docs.limit(0), items).count() == 0
    assert find_passages(docs, items.limit(0)).count() == 0
