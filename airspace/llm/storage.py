"""Intermediate tables kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspace.plans.workspace import run_dir


#: Lets Spark delete a query's shuffle files when the query ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and continue from the files.

    Several branches can then read a costly result without computing it again,
    and a lost executor costs a re-read.  The shuffle files behind it are freed
    at once, so a job of several steps needs the disk of its largest one.
    """
    spark = df.sparkSession
    path = run_dir(spark, name, name)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` narrow rows, else as it is."""
    return F.broadcast(df) if df.count() <= rows else df
