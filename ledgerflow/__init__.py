"""ledgerflow: banking data pipelines on Spark.

Three independent pipelines built from DataFrame, Spark SQL and Structured
Streaming primitives:

* ``etl``: cleans transaction documents and customer rows into a fact table
  and two dimensions, loaded all-or-nothing;
* ``warehouse``: a star schema with masked and summary views, data-quality
  rules and analytical reports;
* ``streaming``: raw JSON transaction events into an archive, time-series
  points and dashboard metrics.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
