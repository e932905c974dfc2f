"""Star-schema warehouse jobs and applied statistics for large tables, built on PySpark."""
