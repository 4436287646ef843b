"""playmart: listening-activity analytics on Spark.

The library turns a song catalog and listening-event logs into star schemas
(relational, warehouse and lake profiles) and query-keyed serving tables, with
key and reference checks, all as DataFrame-to-DataFrame functions built from
Spark's own expressions.

Layout:

* ``functions`` - column expressions: time forms, strict casts, id assignment.
* ``sources``   - readers for catalog files, JSON logs, CSV exports, raw log
  lines, JDBC tables and stored tables.
* ``sinks``     - writers: quoted CSV, partitioned Parquet, keyed layouts,
  catalog tables.
* ``operators`` - reusable relational steps: first/last row per key,
  insert-ignore and upsert merges, song lookups, key and reference checks,
  approximate distinct counts, top-k.
* ``plans``     - the four profiles (relational, warehouse, lake, serving)
  composed from operators.
* ``jobs``      - entry points that read a folder of tables and run one plan.
* ``streaming`` - incremental versions of the loads on Structured Streaming.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "jobs", "streaming"]
