"""Windowed and per-minute aggregates maintained while positions stream in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airspace.functions.timeparts import utc_minute
from airspace.streaming.sinks import BATCH, batch_rows, read_batches, read_stored, write_batch


def airborne_window_members(positions: DataFrame, watermark: str = "1 minute") -> DataFrame:
    """Each (one-minute window, airborne aircraft) pair once, with state bounded by the watermark.

    A window's state is dropped once a row more than ``watermark`` newer than
    the window's end has been seen.  A row no more than ``watermark`` older
    than the newest row is never late.
    """
    airborne = positions.where((F.col("on_ground") == F.lit(False)) & F.col("icao24").isNotNull())
    keyed = airborne.withWatermark("ingestion_time", watermark).select(
        F.window("ingestion_time", "1 minute").alias("window"), "icao24"
    )
    return keyed.dropDuplicates(["window", "icao24"]).select(F.col("window.start").alias("window_start"), "icao24")


def _window_count_writer(path: str):
    def run(members: DataFrame, batch_id: int) -> None:
        counts = members.groupBy("window_start").agg(F.count(F.lit(1)).alias("active_flights"))
        write_batch(counts, path, batch_id)

    return run


def start_active_flights(
    positions: DataFrame,
    path: str,
    checkpoint: str,
    watermark: str = "1 minute",
    available_now: bool = True,
    trigger: str | None = None,
) -> StreamingQuery:
    """Count distinct airborne aircraft per one-minute window as positions stream in.

    Each micro-batch writes, per window, the number of aircraft first seen in
    that window during the batch; the de-duplication state guarantees an
    aircraft is counted once per window, so the window's total is the sum
    over batches (see ``read_active_flights``).
    """
    members = airborne_window_members(positions, watermark)
    writer = members.writeStream.outputMode("append").foreachBatch(_window_count_writer(path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or "10 seconds")
    return writer.start()


def read_active_flights(spark: SparkSession, path: str) -> DataFrame:
    """Current count of airborne aircraft per window from the partial counts written so far."""
    return read_batches(spark, path, "window_start timestamp, active_flights long").groupBy("window_start").agg(
        F.sum("active_flights").cast("long").alias("active_flights")
    )


def _hour_key(c: str):
    return F.floor(F.unix_micros(c) / F.lit(3_600_000_000))


def minute_members(positions: DataFrame) -> DataFrame:
    """Partial aggregate per (hour, minute, country, aircraft): reports and speed sums.

    ``hour`` is the number of whole hours since the epoch, a partition key
    that reads back the same under any session time zone.
    """
    return positions.groupBy(
        _hour_key("ingestion_time").alias("hour"),
        utc_minute("ingestion_time").alias("time_bucket"),
        "origin_country",
        "icao24",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("velocity").alias("v_sum"),
        F.count("velocity").alias("v_n"),
    )


def aggregate_members(members: DataFrame) -> DataFrame:
    """The per-minute, per-country aggregate from member rows."""
    return members.groupBy("time_bucket", "origin_country").agg(
        F.count("icao24").alias("aircraft"),
        F.sum("n").cast("long").alias("positions"),
        F.try_divide(F.sum("v_sum"), F.sum("v_n")).alias("avg_velocity"),
    )


def hourly_writer(
    members_path: str, table_path: str, prepare: Callable[[DataFrame], DataFrame], aggregate: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps a table of aggregates current, hour by hour.

    ``prepare`` turns a batch into member rows with an ``hour``, which are
    stored; ``aggregate`` turns all members of some hours into these hours' rows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Members lie by hour, then batch.  Only the hours this batch touched
        # change; they alone are listed, read and computed anew.  Each hour's
        # members come together first, so that a batch writes one file for it
        # (more only if it is too large for one task).
        write_batch(prepare(batch).hint("rebalance", "hour"), members_path, batch_id, ("hour",))
        if not batch_rows(spark, members_path, batch_id, ("hour",)):
            return
        reader = spark.read.option("basePath", members_path)
        written = reader.parquet(f"{members_path}/hour=*/{BATCH}={batch_id}")
        hours = [r[0] for r in written.select("hour").distinct().collect()]
        touched = reader.parquet(*[f"{members_path}/hour={hour}" for hour in hours]).drop(BATCH)
        (
            aggregate(touched).repartition("hour")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("hour")
            .parquet(table_path)
        )

    return run


def hourly_aggregate(touched: DataFrame) -> DataFrame:
    """The per-minute aggregate of whole hours, with their ``hour``, from stored member rows."""
    members = touched.groupBy("hour", "time_bucket", "origin_country", "icao24").agg(
        F.sum("n").alias("n"), F.sum("v_sum").alias("v_sum"), F.sum("v_n").alias("v_n")
    )
    return aggregate_members(members).withColumn("hour", _hour_key("time_bucket"))


def start_flights_agg(
    positions: DataFrame,
    members_path: str,
    agg_path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger: str | None = None,
) -> StreamingQuery:
    """Keep the per-minute, per-country aggregate table current as positions stream in.

    Rows count in their own minute however late they arrive: each batch adds
    its partial aggregates to a member table, then rewrites the hour
    partitions of the aggregate table that it touched.  A rerun of a batch
    replaces its member rows and recomputes the same hours.
    """
    writer = positions.writeStream.foreachBatch(hourly_writer(members_path, agg_path, minute_members, hourly_aggregate)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or "10 seconds")
    return writer.start()


def read_flights_agg(spark: SparkSession, agg_path: str) -> DataFrame:
    """The maintained aggregate table."""
    columns = "time_bucket timestamp, origin_country string, aircraft long, positions long, avg_velocity double"
    return read_stored(spark, agg_path, columns)
