"""metavault: snapshot, restore planning and reconciliation of catalogs and tables on Spark.

The library works on DataFrames.  Metadata relations (catalogs, schemata,
tables, views, columns, grants), the describe and definition captures of a
backup, the restore attempt log and large partitioned data tables all go
through the same built-in Spark operators: filters, equi-joins, grouped
aggregates and file writes.  Restore and teardown are produced as plan
tables (one statement per row) for review instead of being executed.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
