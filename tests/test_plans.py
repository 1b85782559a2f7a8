"""Physical plans stay JVM-side and pruned, and ordered scans hold up under a hot key."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from airspace.operators import ingest as I
from airspace.plans import dashboard, fleet, indicators
from tests.compare import assert_same, duck


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_is_narrow_and_jvm_only(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flight_messages.parquet")
    pages = spark.read.parquet(f"{sf001}/airport_messages.parquet")
    plan = _plan(I.parse_positions(flights)) + _plan(I.runways_from_feed(pages))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(dashboard.aircraft_per_minute(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "icao24" in schema and "ingestion_time" in schema and "callsign" not in schema


def test_top_k_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(dashboard.top_countries(spark, sf001))


def test_no_python_in_analytics(spark, sf001):
    for job in (dashboard.flight_tracks, fleet.flight_segments, fleet.distance_flown, indicators.enrich_positions):
        assert "EvalPython" not in _plan(job(spark, sf001))


COLUMNS = [
    "icao24 string", "callsign string", "origin_country string", "longitude double", "latitude double",
    "baro_altitude double", "on_ground boolean", "velocity double", "true_track double", "vertical_rate double",
    "geo_altitude double", "squawk string", "spi boolean", "position_source bigint", "ingestion_time timestamp",
]


@pytest.fixture(scope="module")
def hot_tables(spark, tmp_path_factory):
    """A made-up position table where one aircraft holds most rows, over three days."""
    rnd = random.Random(3)
    start = dt.datetime(2026, 3, 2, 23, 40, tzinfo=dt.timezone.utc)
    rows = []
    t = start
    for i in range(3000):
        t += dt.timedelta(seconds=rnd.choice([0, 10, 10, 10, 20, 1200, 3600]))
        ground = rnd.random() < 0.3 if i % 7 else None
        for _ in range(rnd.choice([1, 1, 1, 2])):
            rows.append(("hot001", "HOT1    ", "Testland", rnd.choice([-179.5, 10.25, 179.75]),
                         rnd.uniform(-80, 80), rnd.uniform(0, 12000), ground, 200.0, 0.0, 0.0,
                         rnd.uniform(0, 12000), "7700" if i % 500 == 0 else "1200", False, 0, t))
        if i % 3 == 0:
            rows.append(("cold02", None, None, None, 45.0, 1000.0, False, None, 0.0, 0.0, None, None, None, 1, t))
    root = tmp_path_factory.mktemp("hot")
    df = spark.createDataFrame(rows, ", ".join(COLUMNS))
    df.coalesce(1).write.parquet(str(root / "flight_positions.parquet"))
    for name, schema in [("airports", "api_id string, latitude double, longitude double"),
                         ("runways", "airport_api_id string"), ("flight_messages", "record_id bigint"),
                         ("airport_messages", "record_id bigint"), ("aircraft_registry", "icao24 string"),
                         ("country_codes", "country_name string")]:
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job,sql", [
    (dashboard.flight_tracks, dashboard.FLIGHT_TRACKS_SQL),
    (fleet.flight_segments, fleet.FLIGHT_SEGMENTS_SQL),
    (fleet.distance_flown, fleet.DISTANCE_FLOWN_SQL),
    (fleet.airport_movements, fleet.AIRPORT_MOVEMENTS_SQL),
    (fleet.aircraft_activity_daily, fleet.AIRCRAFT_ACTIVITY_DAILY_SQL),
    (fleet.emergency_squawks, fleet.EMERGENCY_SQUAWKS_SQL),
])
def test_ordered_scans_with_a_hot_aircraft(spark, hot_tables, job, sql):
    assert_same(job(spark, hot_tables), duck(hot_tables), sql)
