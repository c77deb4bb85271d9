"""gridhouse: Spark jobs that build an electricity-system warehouse from Parquet extracts.

The package is organised by role:

* ``sources``   - reading raw extracts (whole tables, one forecast vintage, declared schemas)
* ``sinks``     - writing gzip Parquet datasets, partition overwrites and catalog registration
* ``operators`` - reusable DataFrame operators: projections, lookups, joins, dedup, pivots,
                  audits, graph clustering
* ``functions`` - column expressions: strict casts, text normalisation, value parsing
* ``plans``     - the warehouse jobs and reports, composed from the operators
* ``streaming`` - Structured Streaming versions of the loads

Every job is a function from DataFrames to a DataFrame; table rows never pass through the
Python driver.
"""

__version__ = "0.1.0"
