"""Jobs: each reads the tables it needs from a data folder and returns one
report as a lazy DataFrame. Signature: ``job(spark, data_root) -> DataFrame``.

Modules keep, beside each job, the equivalent DuckDB SQL over the same tables
(registered as views under their table names) as an independent statement of
what the job returns; the test suite compares the two.
"""
