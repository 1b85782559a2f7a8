"""End-to-end jobs over a folder of stored tables.

Each job takes a ``SparkSession`` and the folder holding the tables and
returns a DataFrame, so it can be scheduled, tested or composed as is.  Jobs
that must persist a table write it under ``spark.checkpoint.dir`` (see
``workspace``) and return what they read back.  Where plain SQL can state a
job's answer, the module keeps it beside the job as ``<NAME>_SQL``; the test
suite runs that SQL in DuckDB over the same tables and compares.
"""
