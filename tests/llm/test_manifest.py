import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fretekit.llm import manifest
from fretekit.llm.manifest import build_manifest, completed_nodes, folded_root, leaf_digest, log_place


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of digests and, for each of them, its siblings from the bottom up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, k in zip(ways, at):
            way += nodes[k ^ 1:(k ^ 1) + 1]
        nodes = [digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
        at = [k // 2 for k in at]
    return nodes[0], ways


def plain_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
        groups[row[1]].append((row[0] is not None, row[0] or 0, digest(text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    return sorted((i if there else None, leaf, trees[g][0], root, "".join(way + top)) for g, top in zip(order, tops)
                  for (there, i, leaf), way in zip(sorted(groups[g]), trees[g][1]))


@pytest.mark.parametrize("bits", [12, 3])
def test_proofs_equal_step_by_step_hashing(spark, monkeypatch, tmp_path, bits):
    monkeypatch.setattr(manifest, "BITS", bits)
    monkeypatch.setattr(manifest, "BLOCK", 1 << bits)
    rng = random.Random(3)
    rows = [(k * 7 % 1009, rng.choice(["en", "en", "en", "dé", "", "en-x"]), rng.choice([None, "", "ü x", "long " * 50])) for k in range(1000)]
    rows += [(5000, None, "alone"), (5001, "one", None), (12, "en", "again"), (12, "en", "again"), (1, "en", "w" * 1_000_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, leaf string").repartition(5)
    found = build_manifest(docs, str(tmp_path / "m"), ["doc_id", "lang", "text"], keep={"size": F.length("text")})
    got = found.withColumn("folded", folded_root("leaf", "siblings", "sides")).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in got) == plain_manifest(rows)
    assert all(r.folded == r.root for r in got) and max(r.size or 0 for r in got) == 1_000_000


def test_changed_leaves_do_not_lead_to_the_root(spark, tmp_path):
    docs = spark.createDataFrame([(k, "a" if k % 3 else None, k) for k in range(50)], "doc_id long, lang string, n int")
    changed = leaf_digest([F.col("doc_id"), F.col("n") + F.when(F.col("doc_id") == 7, 1).otherwise(0)])
    found = build_manifest(docs, str(tmp_path / "m"), ["doc_id", "n"], keep={"claimed": changed})
    wrong = found.where(folded_root("claimed", "siblings", "sides") != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [7]


def test_missing_ids_single_rows_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(None, None)], "doc_id long, lang string")
    alone = build_manifest(docs, str(tmp_path / "one"), ["doc_id"]).first()
    assert alone.leaf == alone.subroot == alone.root == digest("-") and alone.siblings == alone.sides == ""
    assert build_manifest(docs.limit(0), str(tmp_path / "none"), ["doc_id"]).count() == 0


def test_log_places_follow_from_subtree_sizes():
    for leaves in (1, 2, 3, 7, 8, 9, 100):
        nodes, height = [f"{k}" for k in range(leaves)], (leaves - 1).bit_length()
        log, level = completed_nodes(nodes, height), nodes
        for k in range(height + 1):
            assert [log[p] for p in log_place(k, np.arange(len(level)), leaves)] == level
            level = [digest("".join(level[j:j + 2])) for j in range(0, len(level), 2)]
        assert len(log) == log_place(height, np.arange(1), leaves)[0] + 1
