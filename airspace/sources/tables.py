"""The stored tables, read from a folder holding one Parquet dataset per table.

Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
Streaming reads use the fixed record schemas of ``airspace.schemas`` rather
than inferring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airspace.schemas import AIRPORT_MESSAGE_SCHEMA, FLIGHT_MESSAGE_SCHEMA, POSITION_SCHEMA

STREAM_SCHEMAS: dict[str, T.StructType] = {
    "flight_messages": FLIGHT_MESSAGE_SCHEMA,
    "airport_messages": AIRPORT_MESSAGE_SCHEMA,
    "flight_positions": POSITION_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a stored table."""
    return spark.read.parquet(table_path(root, name))


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    return _status(spark, path) is not None


def _is_file(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isFile()


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored table as a stream of its files, in file order.

    New files landing in the table's location are picked up by later
    micro-batches; ``max_files_per_trigger`` bounds each batch.  A table
    stored as a single file is streamed from its folder, filtered by name.
    """
    reader = spark.readStream.schema(schema or STREAM_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(root, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(path.rsplit("/", 1)[0] or "/")
    return reader.parquet(path)
