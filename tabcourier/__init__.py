"""Spark-native delivery of warehouse tables.

The package prepares and delivers tabular data at scale: one named CSV per key,
even numbered batches for profile APIs, long-to-wide measure pivots, one report
run for many audiences, reconciliation of two exports, and text and schema
clean-up on the way.  Every operator is a plain DataFrame or Column function;
planning and execution are left to Spark.

Subpackages:

* ``functions`` - Column expressions (text scrub, slugs, number parsing, dates,
  filter sets, paths, JSON records, reply verdicts).
* ``operators`` - DataFrame -> DataFrame operators (projections, reshaping,
  numbering and splits, reconciliation, lookups, audience tagging).
* ``sources`` - readers for tables, CSV, raw lines, bucket objects, archives,
  cell grids and report specs.
* ``sinks`` - named-file writers, archives, published tables and transports.
* ``plans`` - end-to-end jobs that take ``(spark, tables_dir)``.
* ``streaming`` - incremental versions of the profile merge and reply summary.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
