"""lakeloader: batch and streaming ETL on Spark.

Ingest delimited text, nested JSON, columnar files and URLs; type, validate
and flatten the records; query them with DataFrame operations and SQL; land
them in partitioned Parquet, catalog tables or SQL databases.

Subpackages:

* ``sources``   - readers for files, fetched URLs and message payloads
* ``functions`` - Column -> Column helpers (text, dates, numbers, nesting)
* ``operators`` - DataFrame -> DataFrame building blocks (keys, windows,
  delimited-record validation, audit-log flattening)
* ``sinks``     - file, catalog and JDBC writers with their load modes
* ``streaming`` - stream sources, foreachBatch sinks and run helpers
* ``plans``     - the end-to-end jobs, one function per job
"""

__version__ = "0.1.0"
