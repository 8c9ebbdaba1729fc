import random
from collections import Counter, defaultdict

import pytest

from fretekit.llm.mixing import draw_mix, leaf_budgets

LEVELS = ["domain", "lang", "source"]


def plain_share(budget, children):
    """Share a budget among (weight, most) pairs; what full ones leave goes to the others."""
    got = {k: 0.0 for k in children}
    free = {k for k, (w, m) in children.items() if w > 0 and m > 0}
    while free:
        left, weight = budget - sum(got[k] for k in children if k not in free), sum(children[k][0] for k in free)
        full = {k for k in free if children[k][1] <= left * children[k][0] / weight * (1 + 1e-12)}
        if not full:
            return got | {k: left * children[k][0] / weight for k in free}
        got |= {k: children[k][1] for k in full}
        free -= full
    return got


def plain_budgets(leaves, weights, epochs, budget):
    def usable(path):
        return all(weights.get(path[:d], 1) > 0 for d in (1, 2, 3))

    def below(node, amount):
        if len(node) == 3:
            return {node: amount}
        most = defaultdict(float)
        for path, tokens in leaves.items():
            if path[:len(node)] == node:
                most[path[:len(node) + 1]] += epochs * tokens * usable(path)
        out = {}
        for child, part in plain_share(amount, {c: (weights.get(c, 1), m) for c, m in most.items()}).items():
            out |= below(child, part)
        return out

    return below((), min(budget, epochs * sum(t for p, t in leaves.items() if usable(p))))


def test_budgets_equal_step_by_step_sharing(spark):
    rng = random.Random(8)
    for _ in range(4):
        leaves = {(d, l, s): rng.choice([1, 10, 100, 1000]) for d in "ab" for l in ["en", "fr", None] for s in "xyz" if rng.random() < 0.8}
        weights = {("a",): 3, ("a", "en"): 2, ("b", None): 0.5, ("b", "fr"): 0, ("a", "en", "x"): 5}
        budget = rng.choice([50, 900, 5000, 10**6])
        frame = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, source string, tokens long")
        got = {(r.domain, r.lang, r.source): r.budget for r in leaf_budgets(frame, LEVELS, weights, 2, budget).collect()}
        assert got == pytest.approx(plain_budgets(leaves, weights, 2, budget))


def test_draws_whole_passes_and_a_prefix(spark):
    rng = random.Random(9)
    rows = [(k, " ".join(["w"] * rng.randrange(1, 30)), "big" if k % 3 else "small", None) for k in range(3000)]
    rows += [(5000, None, "big", None), (5001, "", "big", None), (None, "w w", "big", None), (1, rows[1][1], "big", None), (7000, "w " * 9000, "big", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens int")
    levels = {"lang": "source", "source": "source"}
    mix = draw_mix(docs, levels, {("small",): 4, ("big",): 1}, epochs=3)
    drawn = mix.collect()
    size = Counter()
    for _, text, source, _ in rows:
        size[source] += len((text or "").split())
    total = sum(size.values())
    got = Counter()
    for r in drawn:
        got[r.source] += r.tokens
    want = {"small": min(3 * size["small"], 0.8 * total)}
    want["big"] = total - want["small"]
    for source in want:  # a pass ends before the document that would exceed the budget
        assert want[source] - 9000 * (source == "big") - 30 < got[source] <= want[source] + 1e-6
    often = Counter((r.doc_id, r.epoch) for r in drawn)
    assert max(n for (i, _), n in often.items() if i != 1) == 1 and {5000, 5001}.isdisjoint(i for i, _ in often)
    assert sorted(map(tuple, drawn), key=str) == sorted(map(tuple, draw_mix(docs.repartition(7), levels, {("small",): 4, ("big",): 1}, epochs=3).collect()), key=str)
    assert draw_mix(docs.limit(0), levels, {}).count() == 0


def test_fractional_weights_do_not_draw_a_pass_twice(spark):
    rows = [(k, "one two", f"g{k % 3}") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for weights in ({(f"g{k}",): 0.1 for k in range(3)}, {("g0",): 0.7, ("g1",): 0.7, ("g2",): 0.7}):
        drawn = Counter((r.doc_id, r.epoch) for r in draw_mix(docs, {"source": "source"}, weights).collect())
        assert set(drawn.values()) == {1} and set(drawn) == {(k, 0) for k in range(60)}
    alone = docs.where("source = 'g0'")
    assert sorted(r.doc_id for r in draw_mix(alone, {"source": "source"}, {("g0",): 0.7}).collect()) == list(range(0, 60, 3))
