"""lakeetl: batch and streaming ETL building blocks on Spark.

The package turns raw files (CSV, backslash-escaped text, nested JSON,
Parquet) into validated, query-ready tables and publishes them.  Every step is
a plain function over ``DataFrame`` objects so Catalyst sees whole plans:

* ``sources``   - typed readers for CSV, escaped text, JSON, Parquet, listings
* ``sinks``     - overwrite, compacted, partitioned and catalog writes
* ``functions`` - column expressions (dates, numbers, CHAR(n), URLs, names)
* ``operators`` - row rules with quarantine reasons, joins, key checks, latest-row selection
* ``plans``     - the three pipelines (bookings, shop star, video trending)
                  and the reports built on them
* ``streaming`` - file-arrival and incremental jobs on Structured Streaming
* ``cli``       - ``python -m lakeetl.cli`` for scheduled pipeline and report runs
"""

__version__ = "0.1.0"
