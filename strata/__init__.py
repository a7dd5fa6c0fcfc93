"""strata: layered retail-sales tables on Spark.

Raw sale lines from delivered CSV files are upserted into a Bronze table,
cleaned into a Silver snapshot, versioned in a type-2 history and modelled
as a star schema (Gold).  Every step is a DataFrame transformation that
Catalyst plans; storage is plain Parquet.

Sub-packages:

* ``functions`` -- column expressions (typing rules, bands, calendar parts).
* ``operators`` -- reusable DataFrame -> DataFrame steps (header checks,
  deduplication, upsert, type-2 history, dense keys, checked broadcast).
* ``sources``   -- reading and writing tables, CSV landing folders.
* ``plans``     -- the jobs and reports, each a function of
  ``(spark, data_dir)`` over the stored tables.
* ``streaming`` -- Structured Streaming versions of the loaders.
"""

__version__ = "0.1.0"
