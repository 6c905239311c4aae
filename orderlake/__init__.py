"""orderlake: extract, check, load and report on an online shop's order table with Spark.

The package is organised by role:

* ``orderlake.contract``   -- the order table's schema, required columns, domains and defaults.
* ``orderlake.functions``  -- reusable column expressions (rounding, lenient JSON fields).
* ``orderlake.sources``    -- readers and writers: Parquet tables, JDBC key-range scans,
                              status-partitioned snapshot runs, catalog tables.
* ``orderlake.operators``  -- DataFrame-to-DataFrame building blocks: quality rules, reports,
                              JSON metadata parsing, change-feed merges, intake conforming.
* ``orderlake.plans``      -- whole jobs composed from the above (extract, report, load).
* ``orderlake.streaming``  -- Structured Streaming upserts of the change feed.
* ``orderlake.jobs``       -- one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
