"""basketflow: purchase-event analytics on Apache Spark.

Purchase events arrive as escaped comma-separated text lines, landed in one
directory per day. This package turns them into typed purchases (setting bad
lines aside), matches client IPv4 addresses to countries through network
blocks, ranks categories, products and countries, audits the landed files,
streams new lines continuously and exports reports to catalog tables or a
JDBC database.

Layout:

* ``functions``  -- column expressions: address and network parsing, escaped
  field splitting, price and date helpers.
* ``sources``    -- readers: project tables, the landed event log, the purchase
  generator.
* ``operators``  -- DataFrame -> DataFrame building blocks: the bucketed CIDR
  range join, disjoint range flattening, top-N helpers, block audits.
* ``plans``      -- the named jobs, each ``job(spark, data_dir, ...)``.
* ``sinks``      -- event log writer, catalog tables, JDBC export.
* ``streaming``  -- Structured Streaming versions of landing, parsing and the
  running reports.
"""

__version__ = "0.1.0"
