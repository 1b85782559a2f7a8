"""Retry-safe micro-batch sinks for Parquet folders.

A micro-batch that fails after writing is run again with the same batch id
when the query restarts from its checkpoint.  Each sink therefore writes a
batch into its own ``batch_id=N`` partition with dynamic partition
overwrite: a rerun replaces that batch's files instead of adding copies.
Readers see the table as the union of its batch partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspace.sources.tables import path_exists

BATCH = "batch_id"
TABLE_LOG = "table_name string, rows long, error string"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path`` (idempotent)."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table with the columns of ``schema``; empty if nothing was written to it yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*spark.createDataFrame([], schema).columns)


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str, keep_batch: bool = False) -> DataFrame:
    """All rows written by ``write_batch`` to ``path``, with the columns of ``schema``."""
    fields = spark.createDataFrame([], schema).schema.fields
    df = read_stored(spark, path, T.StructType([*fields, T.StructField(BATCH, T.LongType())]))
    return df if keep_batch else df.drop(BATCH)


def batch_rows(spark: SparkSession, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> int:
    """Rows stored for one batch, counted from the Parquet footers of that batch's files only."""
    pattern = "/".join([path.rstrip("/"), *["*"] * len(partition_by), f"{BATCH}={int(batch_id)}"])
    try:
        return spark.read.option("basePath", path).parquet(pattern).count()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise


def counted_writer(
    path: str,
    log_path: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    partition_by: tuple[str, ...] = (),
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends a batch and logs its row count.

    The count is read from the footers of the files the batch wrote, so the
    batch is computed once.  A failed write is logged with its error and
    re-raised, which stops the query before the batch is committed.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = prepare(batch) if prepare else batch
        try:
            write_batch(rows, path, batch_id, partition_by)
            n, error = batch_rows(spark, path, batch_id, partition_by), None
        except Exception as exc:
            n, error = None, f"{type(exc).__name__}: {exc}"[:2000]
        log = spark.createDataFrame([(n, error)], "rows long, error string")
        write_batch(log, log_path, batch_id)
        if error is not None:
            raise RuntimeError(f"micro-batch {batch_id} failed to write: {error}")

    return run


def write_tables(tables: dict[str, tuple[str, DataFrame]], log_path: str, batch_id: int) -> None:
    """Write one micro-batch to several tables, given as name to (path, rows), and log each outcome.

    After a failed write the remaining tables are left out and logged as
    failed too; then the error is raised, which stops the query.
    """
    outcomes: list[tuple[str, int, str | None]] = []
    failed = None
    for name, (path, rows) in tables.items():
        n, error = 0, failed and f"not written, because another table failed: {failed}"
        if failed is None:
            try:
                write_batch(rows, path, batch_id)
                n = batch_rows(rows.sparkSession, path, batch_id)
            except Exception as exc:
                failed = error = f"{type(exc).__name__}: {exc}"[:2000]
        outcomes.append((name, n, error))
    spark = next(iter(tables.values()))[1].sparkSession
    write_batch(spark.createDataFrame(outcomes, TABLE_LOG), log_path, batch_id)
    if failed is not None:
        raise RuntimeError(f"micro-batch {batch_id} failed to write: {failed}")


def read_table_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log of ``write_tables``: per batch and table, the rows written and any error."""
    return read_batches(spark, log_path, TABLE_LOG, keep_batch=True).select(BATCH, "table_name", "rows", "error")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The batch log of a ``counted_writer``: batch id, rows written, error."""
    return read_batches(spark, log_path, "rows long, error string", keep_batch=True).select(BATCH, "rows", "error")
