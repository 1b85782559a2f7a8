"""The traffic indicators, kept up to date straight from the flight feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airspace.functions import json as J
from airspace.functions.geo import grid_cell
from airspace.operators.ingest import parse_positions
from airspace.operators.quality import altitude_reason, clean_positions
from airspace.operators.reference import lookup_join, registry_by_key
from airspace.schemas import PARSED_POSITION_COLUMNS
from airspace.streaming.aggregates import hourly_writer
from airspace.streaming.ingest import spread
from airspace.streaming.sinks import read_stored
from airspace.streaming.state import _start

#: The first and last hour of the years 1 to 9999, in hours since 1970.
_HOURS = (-17_259_888, 70_389_527)


def polled_positions(messages: DataFrame) -> DataFrame:
    """The feed's distinct clean positions with ``poll_time`` (epoch seconds) and its ``hour`` since 1970.

    Records without a whole-number time in the years 1 to 9999 yield nothing.
    """
    timed = messages.select("json_value", J.whole_number(J.member_json("json_value", "$.time")).alias("poll_time"))
    timed = timed.withColumn("hour", F.floor(F.col("poll_time") / 3600)).where(F.col("hour").between(*_HOURS))
    columns = ["hour", "poll_time", *PARSED_POSITION_COLUMNS]
    return clean_positions(parse_positions(timed, keep=("hour", "poll_time")), columns).distinct()


def traffic_indicators(positions: DataFrame, registry: DataFrame, cell_deg: float = 10.0) -> DataFrame:
    """Per ``hour``: airborne aircraft and altitude anomalies by country, and mean speed by grid cell.

    An aircraft's country is its owner's in the registry, else the reported
    one.  Each position adds to the (indicator, zone) pairs it counts for, so
    all three come from one shuffle.
    """
    owners = registry_by_key(registry.where("owner_country IS NOT NULL"), ["owner_country"])
    known = lookup_join(positions.distinct().withColumn("_key", F.lower("icao24")), owners, "_key")
    country = F.coalesce("owner_country", "origin_country")
    cell = F.concat_ws(",", *[grid_cell(c, cell_deg).cast("string") for c in ("latitude", "longitude")])

    def counted(when: Column, indicator: str, zone: Column, aircraft: Column, value: Column) -> Column:
        return F.when(when, F.struct(
            F.lit(indicator).alias("indicator"), zone.alias("zone"), aircraft.alias("aircraft"), value.alias("value")
        ))

    nobody, one = F.lit(None).cast("string"), F.lit(1.0)
    parts = F.array(
        counted(~F.col("on_ground"), "active_flights", country, F.col("_key"), one),
        counted(F.col("velocity").isNotNull(), "avg_speed", cell, nobody, F.col("velocity")),
        counted(altitude_reason().isNotNull(), "altitude_anomalies", country, nobody, one),
    )
    found = known.select("hour", F.explode(F.array_compact(parts)).alias("part")).select("hour", "part.*")
    # Aircraft first, so that a busy one is a single row in the count of its country.
    per_aircraft = found.groupBy("hour", "indicator", "zone", "aircraft").agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    value = (
        F.when(F.col("indicator") == "active_flights", F.count("aircraft").cast("double"))
        .when(F.col("indicator") == "avg_speed", F.sum("total") / F.sum("n"))
        .otherwise(F.sum("total"))
    )
    return per_aircraft.groupBy("hour", "indicator", "zone").agg(value.alias("value"))


def start_traffic_indicators(
    messages: DataFrame, registry: DataFrame, path: str, checkpoint: str, available_now: bool = True, trigger: str | None = None
) -> StreamingQuery:
    """Clean the flight feed, join the registry and keep the indicators current as records stream in.

    Each micro-batch stores its positions by hour and computes the hours it
    touched anew.  Records that come late, twice or under another record id
    therefore leave the right table.  The registry is read anew for every batch.
    """
    writer = hourly_writer(
        f"{path}/positions", f"{path}/indicators",
        lambda batch: polled_positions(spread(batch)), lambda positions: traffic_indicators(positions, registry),
    )
    return _start(messages, writer, checkpoint, "append", available_now, trigger)


def read_traffic_indicators(spark: SparkSession, path: str) -> DataFrame:
    """The maintained table: one row per UTC hour, indicator and zone with something to count."""
    stored = read_stored(spark, f"{path}/indicators", "hour long, indicator string, zone string, value double")
    return stored.withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600))
