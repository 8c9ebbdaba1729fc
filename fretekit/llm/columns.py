"""Column expressions over arrays, for work that stays inside a row, and places of rows in an order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Entries whose running sums are appended one by one.
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is found once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(values: Column) -> Column:
    """Sums of a bigint array up to and with each entry.

    Appending copies the array, so the sums are found block by block, each from the sum of the blocks before it.
    """
    none = F.array().cast("array<bigint>")

    def append(state: Column, value: Column) -> Column:
        upto = state["upto"] + value
        return F.struct(upto.alias("upto"), F.concat(state["sums"], F.array(upto)).alias("sums"))

    def sums(values: Column, begin: Column) -> Column:
        return F.aggregate(values, F.struct(begin.alias("upto"), none.alias("sums")), append, lambda s: s["sums"])

    def by_block(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("bigint"), lambda s, v: s + v))
        return once(sums(totals, F.lit(0).cast("bigint")), lambda ends: F.flatten(F.transform(
            blocks, lambda b, k: sums(b, F.coalesce(F.get(ends, k - 1), F.lit(0))))))

    count = F.greatest(F.ceil(F.size(values) / BLOCK), F.lit(1)).cast("int")
    return once(F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.slice(values, k * BLOCK + 1, BLOCK)), by_block)


def placed(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    """Add each row's ``place`` in its ``group`` by ``order``, from 0, and the group's ``size``.

    Rows are sorted in ranges and written to the new folder ``path``, so a large group is spread over many tasks.
    """
    keys = [group, *order]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).write.parquet(path))
    rows = rows.sparkSession.read.parquet(path)
    own = Window.partitionBy(group)
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .select(F.col(group).alias("_group"), F.col("part").alias("_part"), F.sum("n").over(own).alias("size"),
                     (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (rows.join(parts, (F.col("part") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift", "_group", "_part"))
