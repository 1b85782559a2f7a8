"""A live board of flight legs, kept while positions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airspace.functions.timeparts import seconds_between
from airspace.operators.legs import merge_spans, report_spans
from airspace.streaming.compaction import merging_writer, read_merged
from airspace.streaming.state import LATEST_TIEBREAK, _start

GAP_SECONDS = 900
_KEYS = ["icao24"]
_SPAN = (
    "icao24 string, start_time timestamp, end_time timestamp, callsign string, origin_country string, "
    "longitude double, latitude double, baro_altitude double, velocity double"
)


def _spans(positions: DataFrame) -> DataFrame:
    return merge_spans(report_spans(positions, _KEYS, LATEST_TIEBREAK, LATEST_TIEBREAK, GAP_SECONDS), _KEYS, LATEST_TIEBREAK, LATEST_TIEBREAK, GAP_SECONDS)


def _merged(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, _KEYS, LATEST_TIEBREAK, LATEST_TIEBREAK, GAP_SECONDS)


def start_flight_board(
    positions: DataFrame, path: str, checkpoint: str, available_now: bool = True, trigger: str | None = None
) -> StreamingQuery:
    """Keep the legs of every aircraft up to date as positions stream in.

    Each micro-batch adds its spans of reports to the stored board.  Late
    reports extend, reopen or join legs, because spans merge in any order.
    """
    return _start(positions, merging_writer(path, _spans, _merged), checkpoint, "append", available_now, trigger)


def read_flight_board(spark: SparkSession, path: str) -> DataFrame:
    """The board: every leg with its last known position, closed once 15 minutes have passed since then.

    The clock is the latest report of any aircraft, also of one without an address.
    """
    legs = read_merged(spark, path, _SPAN, _merged)
    now = legs.agg(F.max("end_time").alias("now")).scalar()
    closed = seconds_between(now, F.col("end_time")) > GAP_SECONDS
    return legs.where("icao24 is not null").select(
        "icao24", "start_time", "end_time", F.when(closed, "closed").otherwise("open").alias("status"), "callsign", "longitude", "latitude"
    )
