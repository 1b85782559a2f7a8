"""Traffic indicators and position-table quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airspace.operators import geo as G
from airspace.operators import quality as Q
from airspace.operators import reference as R
from airspace.operators import traffic as T
from airspace.plans.workspace import run_dir
from airspace.sources.tables import read_table, table_path


def _pos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_positions")


def clean_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position rows with an aircraft and a valid location, callsigns trimmed."""
    return Q.clean_positions(_pos(spark, root))


CLEAN_POSITIONS_SQL = """
SELECT icao24, NULLIF(trim(callsign, ' '), '') AS callsign, origin_country, longitude, latitude,
       baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi,
       position_source, ingestion_time
FROM flight_positions
WHERE icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""


def enrich_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position rows with the registry details of their aircraft attached."""
    return R.enrich_positions(_pos(spark, root), read_table(spark, root, "aircraft_registry"))


ENRICH_POSITIONS_SQL = """
SELECT p.*, r.registration, r.manufacturer, r.typecode, r.operator, r.operator_icao
FROM flight_positions p LEFT JOIN aircraft_registry r ON lower(p.icao24) = lower(r.icao24)
"""


def active_flights_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Airborne aircraft per country of registration in the latest batch."""
    return T.active_flights_by_country(_pos(spark, root))


ACTIVE_FLIGHTS_BY_COUNTRY_SQL = """
SELECT origin_country, count(DISTINCT icao24) AS active_flights FROM flight_positions
WHERE ingestion_time = (SELECT max(ingestion_time) FROM flight_positions) AND on_ground = false
GROUP BY origin_country
"""


def avg_speed_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Mean ground speed and report count per 10-degree cell."""
    return G.avg_speed_by_zone(_pos(spark, root), 10.0)


AVG_SPEED_BY_ZONE_SQL = """
SELECT CAST(floor(latitude / 10.0) AS BIGINT) AS lat_cell, CAST(floor(longitude / 10.0) AS BIGINT) AS lon_cell,
       avg(velocity) AS avg_velocity, count(*) AS positions
FROM flight_positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""


def altitude_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Position rows whose altitude readings break a rule, with the first rule broken."""
    return Q.altitude_anomalies(_pos(spark, root))


ALTITUDE_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN baro_altitude < -500 OR baro_altitude > 20000 THEN 'baro_out_of_range'
    WHEN abs(baro_altitude - geo_altitude) > 1000 THEN 'baro_geo_mismatch'
    WHEN on_ground AND baro_altitude > 5000 THEN 'high_on_ground'
  END AS reason
  FROM flight_positions
) WHERE reason IS NOT NULL
"""


def flights_agg(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the per-minute, per-country aggregate; returns the stored table."""
    out = run_dir(spark, "flights_agg", table_path(root, "flight_positions")) + "/table"
    T.flights_agg(_pos(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


FLIGHTS_AGG_SQL = """
SELECT date_trunc('minute', ingestion_time) AS time_bucket, origin_country,
       count(DISTINCT icao24) AS aircraft, count(*) AS positions, avg(velocity) AS avg_velocity
FROM flight_positions GROUP BY 1, 2
"""


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reports, aircraft and airborne reports of each ingestion batch."""
    return T.snapshot_summary(_pos(spark, root))


SNAPSHOT_SUMMARY_SQL = """
SELECT ingestion_time, count(*) AS positions, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (WHERE on_ground = false) AS airborne
FROM flight_positions GROUP BY ingestion_time
"""


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods of more than a minute without any ingestion batch."""
    return T.feed_gaps(_pos(spark, root), 60.0)


FEED_GAPS_SQL = """
WITH d AS (SELECT DISTINCT ingestion_time AS t FROM flight_positions),
l AS (SELECT t, lag(t) OVER (ORDER BY t) AS prev FROM d)
SELECT prev AS gap_start, t AS gap_end, (epoch_us(t) - epoch_us(prev)) / 1000000.0 AS gap_seconds
FROM l WHERE prev IS NOT NULL AND (epoch_us(t) - epoch_us(prev)) / 1000000.0 > 60
"""


def dedupe_positions(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each position row written more than once."""
    return Q.dedupe_positions(_pos(spark, root))


DEDUPE_POSITIONS_SQL = "SELECT DISTINCT * FROM flight_positions"


def position_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of reports per position source, per country and hour."""
    return T.position_source_mix(_pos(spark, root))


POSITION_SOURCE_MIX_SQL = """
WITH c AS (SELECT date_trunc('hour', ingestion_time) AS hour, origin_country, position_source, count(*) AS reports
           FROM flight_positions GROUP BY 1, 2, 3)
SELECT *, CAST(reports AS DOUBLE) / sum(reports) OVER (PARTITION BY hour, origin_country) AS share FROM c
"""
