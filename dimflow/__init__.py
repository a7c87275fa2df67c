"""dimflow: dimensional-warehouse building blocks on stock Apache Spark.

The package is organised by role:

* ``dimflow.sources``    - reading and writing tables (Parquet, CSV, JDBC), source audits.
* ``dimflow.functions``  - column expressions shared by the operators (keys, hashes, labels).
* ``dimflow.operators``  - reusable DataFrame operators: incremental upsert, change-data
  capture, Type 2 history, point-in-time joins, data-quality checks, table history,
  approximate statistics.
* ``dimflow.plans``      - the retail bronze / silver / gold warehouse composed from the
  operators, plus the reports run on it.
* ``dimflow.streaming``  - Structured Streaming forms of the change-log ingest and the
  silver order load.

Every operator is a function from DataFrames to a DataFrame; nothing is collected to the
driver except check statuses and a handful of scalars.
"""

__version__ = "0.1.0"
