"""Named batch jobs over a folder of sale-event tables.

Every job takes ``(spark, root)``: ``root`` is the folder holding the tables
as ``<name>.parquet``.  Jobs are lazy; they return a DataFrame and run
nothing until the caller acts on it.
"""
