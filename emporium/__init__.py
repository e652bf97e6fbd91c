"""Retail analytics on Spark.

The package cleans a retailer's raw sales, customer, product, store and
exchange-rate tables into a typed star schema, loads them as warehouse
tables, and answers business questions about customers, products, stores
and revenue. Every analysis is a lazy DataFrame built from Spark's own
functions, so the same code runs on a laptop or on a cluster.

Layout:

* ``functions``  column expressions (date and money parsing, age bands, margins)
* ``operators``  reusable DataFrame operators (cleaning, rate collapse,
  size-checked broadcast joins, histograms, dense ids, ranking, profiling)
* ``sources``    readers for the raw tables and raw CSV files, and table sinks
* ``plans``      the analyses: business questions, dashboard datasets,
  insights, quality reports, loaders, clustering and forecasts
* ``streaming``  Structured Streaming loaders and running aggregates
* ``jobs``       one ``(spark, folder)`` entry point per analysis
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
