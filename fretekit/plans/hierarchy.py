"""Queries on the plant / micro route / municipal route hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fretekit.operators import hierarchy
from fretekit.plans import tables


def hierarchy_rollup(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy.hierarchy_rollup(tables.deliveries(spark, base))


def hierarchical_opportunity(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy.hierarchical_opportunity(tables.deliveries_with_microregion(spark, base))
