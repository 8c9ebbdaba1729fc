"""fretekit: freight-cost analytics on Spark.

The library turns a shipper's raw delivery export into cleaned deliveries and then
into reference prices, opportunities, route selections, trends, carrier scores,
model features and MLlib models.  Every operator is a plain function from one or
more DataFrames to a DataFrame, written with built-in Spark expressions so that
Catalyst and adaptive execution plan the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
