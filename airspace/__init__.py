"""Air-traffic analytics on Spark.

Parses raw flight and airport feeds into typed position, airport and runway
tables, and answers dashboard, data-quality and traffic questions over them.
Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans the work and it runs unchanged on a laptop
or a large cluster.  Streaming jobs reuse the same functions under Structured
Streaming.
"""

__version__ = "0.3.0"
