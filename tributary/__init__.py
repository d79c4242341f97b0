"""tributary: ingest, clean and enrich tables and streams on Apache Spark.

The package is a set of plain functions over Spark DataFrames:

* ``sources``   - readers for Parquet, CSV, whole text objects, JSON documents, JDBC.
* ``sinks``     - table replace / append / day-partitioned writes, CSV export, JDBC writes.
* ``functions`` - column expressions: payload decoding, JSON classification, tokens, markup.
* ``operators`` - relational building blocks and the model-backed operators
                  (fuzzy name matching, entity tagging, retrieval, summaries, forecasting).
* ``streaming`` - Structured Streaming jobs over message topics.
* ``plans``     - the named jobs, each a function ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
