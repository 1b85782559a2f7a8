"""Emergency codes followed up to the landing, kept while positions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airspace.functions.timeparts import seconds_between
from airspace.operators.legs import merge_spans, report_spans
from airspace.operators.reference import sized_lookup
from airspace.operators.tracks import EMERGENCY_SQUAWKS, airport_movements
from airspace.streaming.compaction import merging_writer, read_merged
from airspace.streaming.sinks import read_batches, write_batch
from airspace.streaming.state import _start

GAP_SECONDS = 900
_KEYS = ["icao24", "squawk"]
_SPAN = "icao24 string, squawk string, start_time timestamp, end_time timestamp"
_FLAG = "icao24 string, ingestion_time timestamp, on_ground boolean"


def _spans(positions: DataFrame) -> DataFrame:
    coded = positions.where(F.col("icao24").isNotNull() & F.col("squawk").isin(EMERGENCY_SQUAWKS))
    return _merged(report_spans(coded, _KEYS, gap_seconds=GAP_SECONDS))


def _merged(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, _KEYS, gap_seconds=GAP_SECONDS)


def start_emergency_landings(
    positions: DataFrame, path: str, checkpoint: str, available_now: bool = True, trigger: str | None = None
) -> StreamingQuery:
    """Keep every emergency, and what is needed to tell when it ended, as positions stream in.

    Each micro-batch adds the spans in which aircraft sent an emergency code,
    which merge in any order, and the distinct on-ground flags.  A late flag
    can undo a landing and a late code can start an emergency in the past, so
    the flags of all aircraft are kept, and nothing is decided for good.
    """
    codes = merging_writer(f"{path}/codes", _spans, _merged)

    def write(batch: DataFrame, batch_id: int) -> None:
        codes(batch, batch_id)
        flags = batch.select("icao24", "ingestion_time", "on_ground").dropna().distinct()
        write_batch(flags, f"{path}/flags", batch_id)

    return _start(positions, write, checkpoint, "append", available_now, trigger)


def read_emergency_landings(spark: SparkSession, path: str, within_seconds: float = 7200.0) -> DataFrame:
    """Each emergency with the aircraft's first landing after it began, NULL if none came in time."""
    codes = read_merged(spark, f"{path}/codes", _SPAN, _merged)
    emergencies = codes.select("icao24", "squawk", F.col("start_time").alias("emergency_time"))
    # Few aircraft ever send such a code; the flags of all others go at the scan.
    concerned = sized_lookup(emergencies.select("icao24").distinct())
    flags = read_batches(spark, f"{path}/flags", _FLAG).join(concerned, "icao24", "left_semi")
    landings = airport_movements(flags).where("event = 'landing'").select(F.col("icao24").alias("_of"), "event_time")
    delay = seconds_between("event_time", "emergency_time")
    in_time = (F.col("icao24") == F.col("_of")) & (delay > 0) & (delay <= within_seconds)
    return (
        emergencies.join(landings, in_time, "left")
        .groupBy("icao24", "squawk", "emergency_time")
        .agg(F.min("event_time").alias("landing_time"))
    )
