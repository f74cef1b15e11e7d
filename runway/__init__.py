"""runway: flight-delay analytics on Apache Spark.

Loads and profiles departure feeds, filters and aggregates them with the
DataFrame API or SQL, draws reproducible samples and train/test splits, fits
and evaluates least-squares delay models, compares experiment runs and
predicts arrival clock times for tables and streams.

Every operator takes and returns Spark DataFrames (or Columns), so the work
runs on the cluster; only model coefficients and run parameters ever reach the
Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
