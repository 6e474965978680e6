"""salesflow: point-of-sale analytics on Apache Spark.

Raw JSON basket messages are decoded into sale lines (bronze), enriched with
store and product attributes (silver), aggregated into one-minute store totals
that feed a live serving table and dashboard, and loaded incrementally into a
star-schema warehouse.  Every transform is a function from DataFrames to a
DataFrame, so the same code runs on batch tables and on streams.

Layout:

* ``salesflow.functions`` - column expressions (time parsing, money, keys).
* ``salesflow.operators`` - DataFrame transforms (decode, enrich, windows,
  deduplication, warehouse deltas, checks, reports, live metrics).
* ``salesflow.sources`` - readers and writers (topic, lake, warehouse,
  serving table, object-store settings).
* ``salesflow.plans`` - runnable batch jobs and one function per report,
  each taking ``(spark, folder)``.
* ``salesflow.streaming`` - Structured Streaming jobs (bronze, silver,
  quarantine, minute totals, live upsert).
"""

__version__ = "0.1.0"
