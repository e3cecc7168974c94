"""Jobs over a folder of trip tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<name>.parquet`` and returns a DataFrame. Where a report has
an exact answer, a DuckDB statement over the same tables (registered as views
under their table names) is kept beside it as ``<NAME>_SQL`` for testing.
"""
