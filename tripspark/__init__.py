"""Spark-native operators and jobs for taxi trip-duration data.

The package is organised by what code does:

- ``functions``: ``Column -> Column`` helpers (geometry, calendar, text, numbers).
- ``operators``: ``DataFrame -> DataFrame`` table operators (features, cleaning,
  quality checks, profiles, zones, side-table enrichment, sampling, monitoring).
- ``sources``: readers and writers (Parquet landing, zipped CSV deliveries,
  CSV export, the prediction log, the zone set).
- ``models``: training and scoring of the trip-duration models.
- ``plans``: end-to-end jobs over a folder of tables, one function per report.
- ``streaming``: Structured Streaming versions of scoring and monitoring.
"""

__version__ = "0.1.0"
