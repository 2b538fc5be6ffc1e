"""setlist: Spark jobs that clean, enrich, merge and profile a music catalogue.

The package is organised by role:

- ``functions``: column expressions (text normalisation, derived features,
  artist recovery from credit text).
- ``operators``: reusable ``DataFrame -> DataFrame`` steps (filters,
  deduplication, joins, statistics, top-k, lookup payload handling).
- ``sources``: readers and writers (Parquet tables, CSV, JSON, JDBC, Spark
  catalog tables, the batched remote lookup).
- ``plans``: the composed cleaning, merging and reporting jobs.
- ``streaming``: incremental versions of the landing and cleaning jobs.
- ``jobs``: one entry point per job, taking a session and a tables folder.
"""

__version__ = "0.1.0"
