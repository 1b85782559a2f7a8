"""Landed files: reference tables in CSV or JSON, and raw API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_scan(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | str | None = None,
    stream: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV, JSON (one document per line, or ``multiLine`` arrays), text or Parquet.

    CSV defaults to a header row.  A schema is required for streams and
    recommended for batches, so nothing is inferred on a large input.
    """
    opts = dict(options)
    if fmt == "csv":
        opts.setdefault("header", "true")
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def landed_responses(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Raw API responses, one JSON document per line, as the single column ``json_value``."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).withColumnRenamed("value", "json_value")
