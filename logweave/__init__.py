"""logweave: Spark DataFrame jobs for behavioural, search, ad-tracking and price logs.

The package is organised by layer:

* ``logweave.functions``  Column -> Column expressions (categories, time UUIDs, text, dates).
* ``logweave.operators``  DataFrame -> DataFrame building blocks (aggregates, joins, ranking,
  set operations, sketches, graph and clustering jobs).
* ``logweave.sources``    readers and writers (daily files, JDBC, workbooks, partitioned tables).
* ``logweave.plans``      the end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``logweave.streaming``  Structured Streaming versions of the incremental jobs.

Nothing runs at import time and no job collects table data to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
