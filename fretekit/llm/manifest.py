"""Merkle manifests: prove that a row belongs to a dataset without reading the dataset.

Every row is a leaf, the SHA-256 of its columns.  The rows of each group, in the order of their ids, are the leaves
of a binary tree, and the groups' roots are the leaves of one more tree, whose root stands for the whole dataset.
A node is the digest of its two children; the last node of a level, if it is alone, is hashed on its own.

Trees grow in aligned blocks of ``BLOCK`` leaves.  The builder of a block appends its nodes to a log in the order in
which they are complete, children before parents; the blocks' tops are the leaves of the next round.  A node's place
in such a log follows from the sizes of the subtrees before it, so a proof is read off the log without pointers.
No task holds more than one block, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fretekit.llm.columns import placed

#: Levels that one builder adds, and the leaves of its block.
BITS = 12
BLOCK = 1 << BITS
LOG = "tree string, size long, block long, nodes array<string>, top string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of values in a row: ``-`` for a missing one, else its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def completed_nodes(leaves: list[str], height: int) -> list[str]:
    """Nodes of the tree over ``leaves``, ``height`` levels above them, in the order in which they are complete."""
    log, waiting = [], [""] * height
    for at, node in enumerate(leaves):
        log.append(node)
        for level in range(height):
            if at >> level & 1:
                node = _digest(waiting[level] + node)
            elif at == len(leaves) - 1:
                node = _digest(node)
            else:
                waiting[level] = node
                break
            log.append(node)
    return log


def log_place(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Place in the log of the ``index``-th node of a level, for a tree of ``leaves`` leaves."""
    start = index << level
    own = np.minimum(leaves - start, 1 << level)
    before = sum(start >> k for k in range(BITS + 1))  # a tree over so many leaves has these nodes
    return before + sum(-(-own >> k) for k in range(level + 1)) - 1


def _height(size: int) -> int:
    """Levels that a block adds to a tree of ``size`` leaves."""
    return min(BITS, (size - 1).bit_length())


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    first = rows.slice(0, 1).to_pylist()[0]
    nodes = completed_nodes(rows["digest"].to_pylist(), _height(first["size"]))
    return pa.table({"tree": [first["tree"]], "size": [first["size"]], "block": [first["place"] >> BITS],
                     "nodes": pa.array([nodes], pa.list_(pa.string())), "top": [nodes[-1]]})


def _prove(rows: pa.Table, log: pa.Table) -> pa.Table:
    """Add to each leaf of a block its siblings on the way to the tree's root, and their sides."""
    log = log.to_pylist()[0]
    place = rows["place"].to_numpy() & (BLOCK - 1)
    leaves = min(BLOCK, log["size"] - (log["block"] << BITS))
    siblings, sides = [], []
    for level in range(_height(log["size"])):
        other = (place >> level) ^ 1
        there = other << level < leaves
        at = log_place(level, np.where(there, other, 0), leaves)
        siblings.append([log["nodes"][k] if t else "" for k, t in zip(at.tolist(), there.tolist())])
        sides.append(np.where(there, np.where(other & 1, "R", "L"), "-").tolist())
    none = [""] * len(place)
    return (rows.append_column("siblings", pa.array(["".join(x) + log["siblings"] for x in zip(none, *siblings)]))
            .append_column("sides", pa.array(["".join(x) + log["sides"] for x in zip(none, *sides)])))


def _grow(leaves: DataFrame, path: str) -> list[DataFrame]:
    """Build the trees over ``leaves`` (tree, place, size, digest); the logs of all rounds."""
    logs, most = [], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1 or not logs:
        (leaves.select("tree", "place", "size", "digest").groupBy("tree", F.shiftright("place", BITS).alias("block"))
         .applyInArrow(_build, LOG).write.parquet(f"{path}/{len(logs)}"))
        logs.append(leaves.sparkSession.read.parquet(f"{path}/{len(logs)}"))
        leaves = logs[-1].where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))
        most = -(-most // BLOCK)
    return logs


def _roots(logs: list[DataFrame]) -> DataFrame:
    done = [log.where(F.col("size") <= BLOCK).select("tree", F.col("top").alias("root")) for log in logs]
    for more in done[1:]:
        done[0] = done[0].unionByName(more)
    return done[0]


def _proofs(leaves: DataFrame, logs: list[DataFrame]) -> DataFrame:
    """``leaves`` with ``siblings`` and ``sides``, from the logs of all rounds above them."""
    log = logs[0].select("tree", "size", "block", "nodes")
    if len(logs) > 1:
        above = _proofs(logs[0].where(F.col("size") > BLOCK).select("tree", F.col("block").alias("place")), logs[1:])
        log = log.join(above.withColumnRenamed("place", "block"), ["tree", "block"], "left")
    else:
        log = log.withColumns({"siblings": F.lit(""), "sides": F.lit("")})
    log = log.fillna("", ["siblings", "sides"])
    names, text = leaves.columns, StringType()
    schema = StructType([*leaves.schema.fields, StructField("siblings", text), StructField("sides", text)])
    leaves = leaves.withColumn("_block", F.shiftright("place", BITS))

    def prove(rows: pa.Table, log: pa.Table) -> pa.Table:
        return _prove(rows.select(names), log)

    return leaves.groupBy("tree", "_block").cogroup(log.groupBy("tree", "block")).applyInArrow(prove, schema)


def build_manifest(docs: DataFrame, path: str, columns: list[str], id_col: str = "doc_id", group_col: str = "lang",
                   keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Write the leaves and node logs of ``docs`` below the new folder ``path``, and return a proof for every row.

    Leaves are digests of ``columns``.  Returns ``id_col``, ``leaf``, ``subroot`` (of the row's group), ``root``,
    ``siblings`` (the digests that lead from the leaf to the root, one after another), ``sides`` (for each level: is the
    sibling at the left, ``L``, at the right, ``R``, or missing, ``-``) and the columns of ``keep``.

    Missing ids come first, missing groups form a group of their own, which is the first one; equal ids follow their
    leaves' digests.  Repeated rows are leaves of their own.  Columns that are not listed do not matter, whatever
    their names.  An empty table has no proofs.  Texts of any length are hashed where they are read.
    """
    spark, keep = docs.sparkSession, dict(keep or {})
    docs.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("tree"),
                F.col(id_col).alias("id"), leaf_digest(F.col(c) for c in columns).alias("digest"),
                F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in keep.items()]).alias("keep")).write.parquet(f"{path}/digests")
    leaves = placed(spark.read.parquet(f"{path}/digests"), "tree", ["id", "digest"], f"{path}/leaves")
    logs = _grow(leaves, f"{path}/log")
    groups = _roots(logs).select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest"))
    groups = placed(groups, "tree", ["id", "digest"], f"{path}/groups")
    top_logs = _grow(groups, f"{path}/group-log")
    above = (_proofs(groups, top_logs).join(_roots(top_logs), "tree")
             .select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("siblings").alias("more"),
                     F.col("sides").alias("more_sides")))
    return _proofs(leaves, logs).join(above, "tree").select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root",
        F.concat("siblings", "more").alias("siblings"), F.concat("sides", "more_sides").alias("sides"), *[f"keep.{n}" for n in keep])


@F.pandas_udf(StringType())
def folded_root(leaf: pd.Series, siblings: pd.Series, sides: pd.Series) -> pd.Series:
    """Root that follows from a leaf and its proof; it equals the manifest's root only if the leaf is unchanged."""
    roots = []
    for node, others, way in zip(leaf, siblings, sides):
        at = 0
        for side in way:
            other = "" if side == "-" else others[at:at + 64]
            at += len(other)
            node = _digest(other + node if side == "L" else node + other)
        roots.append(node)
    return pd.Series(roots, dtype=object)
