"""tally: business and operational analytics as Spark DataFrame jobs.

Layout:

* ``tally.sources``   declared table schemas, readers and writers (Parquet, CSV,
  JSON, partitioned tables, external connectors).
* ``tally.functions`` column expressions shared by the operators (revenue,
  UTC calendar days, threshold bands, percent change).
* ``tally.operators`` ``DataFrame -> DataFrame`` transforms: commerce reports,
  sales and workforce summaries, metric time-series evaluation, run history.
* ``tally.plans``     jobs that read a folder of tables and run one report;
  each takes ``(spark, data_root)`` and returns a lazy DataFrame.
* ``tally.streaming`` the Structured Streaming forms of the metric jobs.
"""

__version__ = "0.1.0"
