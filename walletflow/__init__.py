"""walletflow: payment-transaction loading and reporting on Apache Spark.

The library reads wallet transaction and user-activity messages (topic dumps
or a live Kafka topic), validates and flags them, upserts them into a small
star schema (``fact_transactions`` plus the ``dim_time`` calendar) and serves
the reports built on top of it, all as Spark DataFrame jobs.

Layout:

* ``walletflow.schemas``     -- table and wire schemas, limits and thresholds
* ``walletflow.functions``   -- column expressions (decode, validate, flag, calendar)
* ``walletflow.sources``     -- topic dumps, the warehouse catalog, JDBC, generators
* ``walletflow.operators``   -- DataFrame -> DataFrame building blocks
* ``walletflow.plans``       -- whole jobs that read a folder of tables
* ``walletflow.streaming``   -- Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
