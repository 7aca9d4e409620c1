"""Entry points for running the library's jobs and reports on a folder of Parquet tables.

Every query takes ``(spark, tables)``, where ``tables`` is a folder as described in
:mod:`pricetrail.sources.tables`, and returns a DataFrame. Input tables are never modified. Queries that write
data use a scratch workspace and return the output read back from it, so they act as dry runs of their jobs.
"""
