"""Excess-price selection against a brute-force restatement on small random clusters."""

import numpy as np

from fretekit.operators import selection as S


def brute_ep(p, w):
    if len(p) == 0:
        return 0.0
    m = sum(p) / len(p)
    return sum((x - m) * y for x, y in zip(p, w) if x > m)


def brute_routes(names, p, w):
    alive = list(range(len(p)))
    while len(alive) > 1:
        ep = brute_ep([p[i] for i in alive], [w[i] for i in alive])
        if abs(ep) < 1e-9:
            break
        cands = []
        for i in alive:
            rest = [j for j in alive if j != i]
            v = (ep - brute_ep([p[j] for j in rest], [w[j] for j in rest])) / ep
            cands.append((round(v, 12), names[i], v, i))
        cands.sort()
        if cands[0][2] >= 0.01:
            break
        alive.remove(cands[0][3])
    return sorted(alive)


def test_leave_one_out_matches_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(200):
        n = int(rng.integers(2, 15))
        p = np.sort(np.round(rng.uniform(0.05, 1.0, n), 3))
        w = rng.uniform(1, 1000, n)
        ep, ep_k = S.leave_one_out(p, w)
        assert np.isclose(ep, brute_ep(list(p), list(w)))
        for k in range(n):
            rest = [i for i in range(n) if i != k]
            assert np.isclose(ep_k[k], brute_ep(list(p[rest]), list(w[rest])), atol=1e-9)


def test_route_selection_matches_brute_force():
    rng = np.random.default_rng(11)
    for _ in range(150):
        n = int(rng.integers(1, 14))
        # Prices repeat on purpose so that ties occur.
        p = np.round(rng.choice([0.1, 0.2, 0.25, 0.3, 0.5, 0.9], n) + rng.choice([0, 0.001], n), 4)
        w = rng.choice([10.0, 100.0, 5000.0], n)
        names = np.array([f"R{i:02d}" for i in rng.permutation(n)], dtype=object)
        got = sorted(np.flatnonzero(S.select_routes(names, p, w)).tolist())
        assert got == brute_routes(list(names), list(p), list(w))


def test_selection_on_spark_keeps_one_route_per_cluster_at_least(spark):
    rows = [("A", "a1", 0.1, 10.0, 10.0), ("A", "a2", 0.1, 10.0, 10.0), ("A", "a3", 0.1, 10.0, 10.0),
            ("B", "b1", 0.5, 100.0, 5.0), ("C", "c1", 0.2, 50.0, 1.0), ("C", "c2", 0.9, 50.0, 1.0)]
    routes = spark.createDataFrame(
        rows, "cluster string, rota_municipio string, indice double, distancia double, volume_total double")
    out = S.ep_representative_routes(routes).collect()
    assert len(out) == len(rows)
    for c in "ABC":
        assert any(r.selecionada for r in out if r.cluster == c)
    means = {r.cluster: r.media_cluster for r in out}
    assert abs(means["A"] - 0.1) < 1e-12 and means["B"] == 0.5
