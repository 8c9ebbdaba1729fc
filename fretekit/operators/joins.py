"""Joining small keyed tables back to the delivery facts.

Reference prices and lookups are aggregates keyed by a bounded dimension
(micro-region, cluster, band, meso pair, plant text).  Joining them back with a
broadcast hash join keeps the fact table where it is: no shuffle of the facts and
no window partitioned by a key that may hold a large share of all rows.  The
broadcast is used only after the small side has been materialised and counted;
beyond the limit the join falls back to a regular shuffle join, which adaptive
execution can still split on skewed keys.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

# Largest number of rows joined by broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def sized(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` hinted for broadcast when it has at most ``max_rows`` rows.

    The small table is persisted so that counting it and joining it read the same
    materialised rows; lost blocks are recomputed from lineage.
    """
    from pyspark.sql import functions as F

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df


def join_small(facts: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a keyed aggregate or lookup to the facts, broadcasting it when small."""
    return facts.join(sized(small, max_rows), on, how)


def join_nulls(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join in which missing keys match each other; the keys are returned once, from ``left``."""
    keys = [on] if isinstance(on, str) else list(on)
    renamed = right.withColumnsRenamed({k: f"_direita_{k}" for k in keys})
    same = [left[k].eqNullSafe(renamed[f"_direita_{k}"]) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_direita_{k}" for k in keys])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach a one-row table of global values (totals, quantiles) to every row.

    An equi-join on a constant key against exactly one broadcast row: each row
    meets one partner, so nothing multiplies and the facts are not shuffled.
    """
    from pyspark.sql import functions as F

    key = "_attach_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "left").drop(key))
