"""Retail inventory and demand analytics on Apache Spark.

The package turns a raw store x product x day feed into the five tables of an
inventory database, reports stock, sales, trend, seasonality and stock-out
risk for a whole catalogue in one job, and builds leak-free demand-forecasting
features and per-category demand models.

Layout:

* ``sources``   -- readers with explicit schemas for the feed and stored tables
* ``functions`` -- reusable column expressions (rounding, ordered first, hashing)
* ``operators`` -- pure ``DataFrame -> DataFrame`` building blocks
* ``plans``     -- jobs that read tables from a folder and compose operators
* ``streaming`` -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
