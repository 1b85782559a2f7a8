"""Emergencies and indicators kept while data streams in, whatever the order of arrival."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from airspace.schemas import FLIGHT_MESSAGE_SCHEMA, POSITION_COLUMNS, POSITION_SCHEMA
from airspace.streaming import emergencies, indicators
from airspace.streaming.ingest import run_to_end
from tests import feed_reference as ref


def land_in_parts(rows, folder, parts=4):
    """Write ``rows`` in an order unrelated to their time and yield before the first and after the last part."""
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).persist()
    for part in range(parts):
        dealt.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
        if part in (0, parts - 1):
            yield part


def test_first_landing_within_two_hours(spark, tmp_path):
    """Invented reports: (aircraft, seconds, code, on ground)."""
    reports = [
        ("a", 0, "7700", False), ("a", 900, "7700", False), ("a", 1801, "7700", False), ("a", 7200, None, True),
        ("b", 0, "7600", False), ("b", 7201, None, True),
        ("c", 0, "7500", True), ("c", 60, None, False), ("c", 120, None, True), ("c", 120, None, False), ("c", 180, None, True),
        ("d", 0, "7000", False), ("d", 60, None, True), (None, 0, "7700", False),
    ]
    rows = spark.createDataFrame(reports, "icao24 string, t long, squawk string, on_ground boolean")
    rows = rows.withColumn("ingestion_time", F.timestamp_seconds("t"))
    missing = {f.name: F.lit(None).cast(f.dataType) for f in POSITION_SCHEMA if f.name not in rows.columns}
    rows.withColumns(missing).select(*POSITION_COLUMNS).write.parquet(str(tmp_path / "landed"))
    source = spark.readStream.schema(POSITION_SCHEMA).parquet(str(tmp_path / "landed"))
    run_to_end(emergencies.start_emergency_landings(source, str(tmp_path / "kept"), str(tmp_path / "checkpoint")))
    found = emergencies.read_emergency_landings(spark, str(tmp_path / "kept"))
    seconds = found.select("icao24", "squawk", F.unix_seconds("emergency_time"), F.unix_seconds("landing_time"))
    assert set(map(tuple, seconds.collect())) == {
        ("a", "7700", 0, 7200), ("a", "7700", 1801, 7200), ("b", "7600", 0, None), ("c", "7500", 0, 180),
    }


def expected_indicators(messages, owners):
    vectors = set()
    for text in messages:
        at = ref.whole_time(ref.document(text)[0])
        if at is None or not -62_135_596_800 <= at <= 253_402_300_799:
            continue
        for icao24, callsign, *rest in ref.position_rows(text):
            lon, lat = rest[1], rest[2]
            if icao24 is not None and lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
                vectors.add((at, icao24, (callsign or "").strip(" ") or None, *rest))
    flying, speeds, odd_heights = defaultdict(set), defaultdict(list), defaultdict(int)
    for at, icao24, _, origin, lon, lat, baro, on_ground, speed, _, _, geo, *_ in vectors:
        hour, country = at // 3600, owners.get(icao24.lower()) or origin
        if on_ground is False:
            flying[hour, "active_flights", country].add(icao24.lower())
        if speed is not None:
            speeds[hour, "avg_speed", f"{int(lat // 10)},{int(lon // 10)}"].append(speed)
        too_far = baro is not None and geo is not None and abs(baro - geo) > 1000
        if baro is not None and (baro < -500 or baro > 20000 or too_far or (on_ground and baro > 5000)):
            odd_heights[hour, "altitude_anomalies", country] += 1
    return {
        **{k: float(len(v)) for k, v in flying.items()},
        **{k: sum(v) / len(v) for k, v in speeds.items()},
        **{k: float(v) for k, v in odd_heights.items()},
    }


def test_indicators_match_a_plain_count(spark, odd, tmp_path):
    """Records come in several batches with a restart; a copy of one comes again under a new id."""
    messages = spark.read.parquet(f"{odd}/flight_messages.parquet").select(*FLIGHT_MESSAGE_SCHEMA.names)
    again = messages.limit(20).withColumn("record_id", F.col("record_id") + 1_000_000)
    registry = spark.read.parquet(f"{odd}/aircraft_registry.parquet")
    landed, path, checkpoint = (str(tmp_path / name) for name in ("landed", "kept", "checkpoint"))
    for _ in land_in_parts(messages.union(again), landed, parts=3):
        source = spark.readStream.schema(FLIGHT_MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landed)
        run_to_end(indicators.start_traffic_indicators(source, registry, path, checkpoint))
    found = indicators.read_traffic_indicators(spark, path)
    rows = found.select((F.unix_seconds("hour") / 3600).cast("long"), "indicator", "zone", "value").collect()
    owners = {r.icao24.lower(): r.owner_country for r in registry.collect()}
    wanted = expected_indicators([r.json_value for r in messages.collect()], owners)
    assert len(rows) == len(wanted) > 0
    assert {tuple(r[:3]): r[3] for r in rows} == pytest.approx(wanted)


def test_indicators_outside_any_known_time(spark, tmp_path):
    """Invented records without a usable poll time give no row."""
    vector = ["abc123", "X", "France", 1, 1, 2.0, 48.0, 100.0, False, 200.0]
    texts = [json.dumps({"time": t, "states": [vector]}) for t in (None, "1700000000", 1.5, 10**17)]
    texts += [json.dumps({"states": [vector]}), None, "{", json.dumps({"time": 1_700_000_000, "states": [vector]})]
    now = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(i, None, t, now) for i, t in enumerate(texts)], FLIGHT_MESSAGE_SCHEMA)
    found = indicators.polled_positions(rows)
    assert [r.poll_time for r in found.collect()] == [1_700_000_000]
