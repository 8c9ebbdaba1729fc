"""Queries on reference prices, opportunities and descriptive statistics of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fretekit.operators import microregion, opportunity, prices, routes
from fretekit.plans import tables


def origin_microregion(spark: SparkSession, base: str) -> DataFrame:
    """Micro-region of every distinct origin plant text, with its deliveries."""
    return microregion.origin_microregion(tables.deliveries(spark, base), tables.dictionary(spark, base))


def route_microregion(spark: SparkSession, base: str) -> DataFrame:
    """Micro-region of the origin side of every micro-region route text."""
    return microregion.route_microregion(tables.deliveries(spark, base), tables.dictionary(spark, base))


def band_prices(spark: SparkSession, base: str) -> DataFrame:
    return prices.band_prices(tables.deliveries(spark, base))


def cluster_prices(spark: SparkSession, base: str) -> DataFrame:
    return prices.cluster_prices(tables.deliveries(spark, base))


def microregion_prices(spark: SparkSession, base: str) -> DataFrame:
    return prices.microregion_prices(tables.deliveries_with_microregion(spark, base))


def meso_prices(spark: SparkSession, base: str) -> DataFrame:
    return prices.meso_prices(tables.deliveries(spark, base))


def micro_cluster_table(spark: SparkSession, base: str) -> DataFrame:
    return prices.micro_cluster_table(tables.deliveries_with_microregion(spark, base))


def route_metrics(spark: SparkSession, base: str) -> DataFrame:
    return prices.route_metrics(tables.deliveries(spark, base))


def carrier_metrics(spark: SparkSession, base: str) -> DataFrame:
    return prices.carrier_metrics(tables.deliveries(spark, base))


def monthly_microregion(spark: SparkSession, base: str) -> DataFrame:
    return prices.monthly_microregion(tables.deliveries_with_microregion(spark, base))


def microregion_summary(spark: SparkSession, base: str) -> DataFrame:
    return prices.microregion_summary(tables.deliveries_with_microregion(spark, base))


def route_cost_stats(spark: SparkSession, base: str) -> DataFrame:
    return prices.route_cost_stats(tables.deliveries(spark, base))


def route_weighted_prices(spark: SparkSession, base: str) -> DataFrame:
    return prices.route_weighted_prices(tables.deliveries(spark, base))


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    return prices.dataset_overview(tables.deliveries_with_microregion(spark, base))


def volume_quantiles(spark: SparkSession, base: str) -> DataFrame:
    d = tables.deliveries(spark, base)
    return prices.volume_quantiles(d, routes.route_aggregates(d))


def cluster_route_count(spark: SparkSession, base: str) -> DataFrame:
    return prices.cluster_route_count(tables.deliveries(spark, base))


def microregion_list(spark: SparkSession, base: str) -> DataFrame:
    return prices.microregion_list(tables.deliveries_with_microregion(spark, base))


def latest_invoices(spark: SparkSession, base: str) -> DataFrame:
    return prices.latest_invoices(tables.deliveries_with_microregion(spark, base))


def _least4(spark: SparkSession, base: str) -> DataFrame:
    return opportunity.opportunity_least4(tables.deliveries_with_microregion(spark, base))


def opportunity_least4(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery: tku against the lowest of four reference means, action and money impact."""
    return _least4(spark, base).select(*opportunity.LEAST4_COLUMNS)


def opportunity_least2(spark: SparkSession, base: str) -> DataFrame:
    return opportunity.opportunity_least2(tables.deliveries_with_microregion(spark, base))


def opportunity_cluster_first(spark: SparkSession, base: str) -> DataFrame:
    return opportunity.opportunity_cluster_first(tables.deliveries_with_microregion(spark, base))


def action_counts(spark: SparkSession, base: str) -> DataFrame:
    return opportunity.action_counts(_least4(spark, base))


def impact_distribution(spark: SparkSession, base: str) -> DataFrame:
    return opportunity.impact_distribution(_least4(spark, base))


def potential_savings(spark: SparkSession, base: str) -> DataFrame:
    return opportunity.potential_savings(_least4(spark, base))


def top_reductions(spark: SparkSession, base: str) -> DataFrame:
    return opportunity.top_reductions(_least4(spark, base))


def top_increases(spark: SparkSession, base: str) -> DataFrame:
    return opportunity.top_increases(_least4(spark, base))


def top_volume(spark: SparkSession, base: str) -> DataFrame:
    return opportunity.top_volume(tables.deliveries(spark, base))
