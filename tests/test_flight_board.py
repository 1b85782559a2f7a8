"""The live flight board: late reports, restarts and snapshots change nothing in the end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airspace.operators.legs import merge_spans, report_spans
from airspace.streaming import board


def test_spans_split_only_above_the_gap(spark):
    times = [0, 900, 1800.000001, 2700, 5000]
    rows = spark.createDataFrame([("a", float(t)) for t in times], "icao24 string, t double")
    pos = rows.select("icao24", F.timestamp_micros((F.col("t") * 1_000_000).cast("long")).alias("ingestion_time"))
    legs = merge_spans(report_spans(pos, ["icao24"]), ["icao24"])
    found = legs.select((F.unix_micros("start_time") / 1e6).alias("s"), (F.unix_micros("end_time") / 1e6).alias("e")).collect()
    assert sorted(map(tuple, found)) == [(0.0, 900.0), (1800.000001, 2700.0), (5000.0, 5000.0)]
