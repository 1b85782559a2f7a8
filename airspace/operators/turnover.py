"""Day-to-day change of each country's fleet, from one stored sketch per country and day.

A theta sketch stands for a set of aircraft.  Sketches can be intersected and
subtracted, so a new day only needs its own positions and the sketches of the
day before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.functions.timeparts import utc_day
from airspace.streaming.sinks import read_stored

#: Sketch size as a power of two: exact up to some 16,000 aircraft, then a standard error of 0.8%.
SKETCH_BITS = 14

_SUMMARY = "origin_country string, fleet binary, day string"


def day_summaries(pos: DataFrame) -> DataFrame:
    """Per UTC day and country (NULL included): the sketch of its aircraft.

    Addresses are hashed first, because sketches leave out empty texts.
    """
    aircraft = F.when(F.col("icao24").isNotNull(), F.xxhash64("icao24"))
    return pos.groupBy(utc_day("ingestion_time").cast("string").alias("day"), "origin_country").agg(
        F.theta_sketch_agg(aircraft, SKETCH_BITS).alias("fleet")
    )


def add_new_days(pos: DataFrame, path: str) -> None:
    """Bring the summaries stored at ``path`` up to date with ``pos``.

    Only positions from the last stored day on are read, as that day may have
    been incomplete.  To count rows that arrive later still, write the
    ``day_summaries`` of their days anew.
    """
    last = read_summaries(pos.sparkSession, path).agg(F.max("day")).first()[0]
    if last is not None:
        start = dt.datetime.combine(last, dt.time(), dt.timezone.utc)
        pos = pos.where(F.col("ingestion_time") >= F.timestamp_seconds(F.lit(int(start.timestamp()))))
    (
        day_summaries(pos).repartition("day")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, with ``day`` as a date."""
    return read_stored(spark, path, _SUMMARY).withColumn("day", F.to_date("day"))


def fleet_turnover(summaries: DataFrame) -> DataFrame:
    """Per country and day, how many aircraft returned, arrived or left compared with the day before.

    A day without reports has an empty fleet; the day before the first one
    counts as such.
    """
    named = summaries.where(F.col("origin_country").isNotNull())
    today = named.select("day", "origin_country", F.col("fleet").alias("now"))
    last = summaries.agg(F.max("day")).scalar()
    before = named.where(F.col("day") < last).select(F.date_add("day", 1).alias("day"), "origin_country", F.col("fleet").alias("was"))
    both = today.join(before, ["day", "origin_country"], "full")

    def size(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")

    counts = both.select(
        "day", "origin_country",
        size(F.theta_intersection("now", "was")).alias("returned"),
        size(F.when(F.col("was").isNull(), F.col("now")).otherwise(F.theta_difference("now", "was"))).alias("arrived"),
        size(F.when(F.col("now").isNull(), F.col("was")).otherwise(F.theta_difference("was", "now"))).alias("departed"),
    )
    return counts.where("returned + arrived + departed > 0")
