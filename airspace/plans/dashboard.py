"""The dashboard's panels and pickers as Spark jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airspace.operators import airports as A
from airspace.operators import geo as G
from airspace.operators import traffic as T
from airspace.sources.tables import read_table


def _pos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_positions")


def _airports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airports")


def aircraft_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aircraft per minute of ingestion over the whole history."""
    return T.aircraft_per_minute(_pos(spark, root))


AIRCRAFT_PER_MINUTE_SQL = """
SELECT date_trunc('minute', ingestion_time) AS time_bucket, count(DISTINCT icao24) AS nb_avions
FROM flight_positions GROUP BY 1 ORDER BY 1
"""


def position_sample(spark: SparkSession, root: str) -> DataFrame:
    """Any 50 stored position rows, for the raw table panel."""
    return T.position_sample(_pos(spark, root), 50)


def airports_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Stored airport rows per country code, largest first."""
    return A.airports_by_country(_airports(spark, root))


AIRPORTS_BY_COUNTRY_SQL = """
SELECT country, count(*) AS total_airports FROM airports GROUP BY country ORDER BY total_airports DESC
"""


def airports_by_private(spark: SparkSession, root: str) -> DataFrame:
    """Stored airport rows per private flag."""
    return A.airports_by_private(_airports(spark, root))


AIRPORTS_BY_PRIVATE_SQL = """
SELECT private, count(*) AS total_airports FROM airports GROUP BY private ORDER BY total_airports DESC
"""


def on_ground_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of stored position rows reported on the ground."""
    return T.on_ground_ratio(_pos(spark, root))


ON_GROUND_RATIO_SQL = """
SELECT avg(CASE WHEN on_ground THEN 1.0 ELSE 0.0 END) * 100 AS avg_onground_ratio FROM flight_positions
"""


def latest_snapshot(spark: SparkSession, root: str, country: str | None = None, callsign: str | None = None) -> DataFrame:
    """Rows of the latest ingestion batch, optionally for one country and callsign."""
    return T.latest_snapshot(_pos(spark, root), country, callsign)


LATEST_SNAPSHOT_SQL = """
SELECT * FROM flight_positions
WHERE ingestion_time = (SELECT max(ingestion_time) FROM flight_positions)
ORDER BY icao24 NULLS LAST
"""


def airport_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every stored airport row, for the airport map layer."""
    return A.airport_listing(_airports(spark, root))


AIRPORT_LISTING_SQL = "SELECT * FROM airports"


def position_history(spark: SparkSession, root: str, country: str | None = None, callsign: str | None = None) -> DataFrame:
    """The whole position history, optionally for one country and callsign."""
    return T.position_history(_pos(spark, root), country, callsign)


POSITION_HISTORY_SQL = "SELECT * FROM flight_positions ORDER BY icao24 NULLS LAST"


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The 20 countries of registration with the most distinct aircraft."""
    return T.top_countries(_pos(spark, root), 20)


TOP_COUNTRIES_SQL = """
SELECT origin_country AS pays_origine, count(DISTINCT icao24) AS nombre_avions
FROM flight_positions WHERE origin_country IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 20
"""


def latest_per_aircraft(spark: SparkSession, root: str, country: str | None = None, callsign: str | None = None) -> DataFrame:
    """One current position per aircraft from the latest ingestion batch."""
    return T.latest_per_aircraft(_pos(spark, root), country, callsign)


LATEST_PER_AIRCRAFT_SQL = """
SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity, ingestion_time
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY icao24
    ORDER BY callsign NULLS LAST, origin_country NULLS LAST, longitude NULLS LAST,
             latitude NULLS LAST, baro_altitude NULLS LAST, velocity NULLS LAST) AS rn
  FROM flight_positions
  WHERE ingestion_time = (SELECT max(ingestion_time) FROM flight_positions)
) WHERE rn = 1 ORDER BY icao24 NULLS LAST
"""


def distinct_countries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct countries of registration for the country picker."""
    return T.distinct_countries(_pos(spark, root))


DISTINCT_COUNTRIES_SQL = """
SELECT DISTINCT origin_country FROM flight_positions ORDER BY origin_country NULLS LAST
"""


def distinct_callsigns(spark: SparkSession, root: str) -> DataFrame:
    """Distinct callsigns, as stored, for the aircraft picker."""
    return T.distinct_callsigns(_pos(spark, root))


DISTINCT_CALLSIGNS_SQL = """
SELECT DISTINCT callsign FROM flight_positions WHERE callsign IS NOT NULL ORDER BY callsign
"""

# Application endpoints of the admin site and the tables behind them.
ENDPOINT_TABLES = {"positions": "flight_positions", "aircrafts": "aircraft_registry"}


def table_row_count(spark: SparkSession, root: str, endpoint: str = "positions") -> DataFrame:
    """Row count of the table behind an admin endpoint; no row for an unknown endpoint."""
    name = ENDPOINT_TABLES.get(endpoint)
    if name is None:
        return spark.createDataFrame([], "rows bigint")
    return T.table_row_count(read_table(spark, root, name))


TABLE_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM flight_positions"


def latest_ingestion_time(spark: SparkSession, root: str) -> DataFrame:
    """Time of the most recent ingestion batch."""
    return T.latest_ingestion_time(_pos(spark, root))


LATEST_INGESTION_TIME_SQL = "SELECT max(ingestion_time) AS latest_ingestion_time FROM flight_positions"


def density_grid_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position reports per 10-degree cell, for the traffic heat map."""
    return G.density_grid(_pos(spark, root), 10.0)


DENSITY_GRID_POSITIONS_SQL = """
SELECT CAST(floor(latitude / 10.0) AS BIGINT) AS lat_cell, CAST(floor(longitude / 10.0) AS BIGINT) AS lon_cell,
       count(*) AS weight
FROM flight_positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""


def density_grid_airports(spark: SparkSession, root: str) -> DataFrame:
    """Stored airport rows per 10-degree cell, for the airport heat map."""
    return G.density_grid(_airports(spark, root), 10.0)


DENSITY_GRID_AIRPORTS_SQL = """
SELECT CAST(floor(latitude / 10.0) AS BIGINT) AS lat_cell, CAST(floor(longitude / 10.0) AS BIGINT) AS lon_cell,
       count(*) AS weight
FROM airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""


def airport_country_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares of the eight largest country groups of stored airports, for the pie chart."""
    return A.airport_country_shares(_airports(spark, root), 8)


AIRPORT_COUNTRY_SHARES_SQL = """
WITH c AS (SELECT country, count(*) AS total_airports FROM airports GROUP BY country),
t AS (SELECT * FROM c ORDER BY total_airports DESC, country ASC NULLS LAST LIMIT 8)
SELECT country, total_airports, CAST(total_airports AS DOUBLE) / sum(total_airports) OVER () AS share FROM t
"""


def flight_tracks(spark: SparkSession, root: str, country: str | None = None, callsign: str | None = None) -> DataFrame:
    """Each aircraft's located positions in time order, for its route."""
    return G.flight_tracks(_pos(spark, root), country, callsign)


FLIGHT_TRACKS_SQL = """
SELECT icao24,
       CAST(row_number() OVER (PARTITION BY icao24 ORDER BY ingestion_time, longitude NULLS LAST,
                               latitude NULLS LAST, geo_altitude NULLS LAST) AS INTEGER) AS seq,
       ingestion_time, longitude, latitude, geo_altitude
FROM flight_positions
WHERE icao24 IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
"""


def map_markers(spark: SparkSession, root: str, country: str | None = None, callsign: str | None = None) -> DataFrame:
    """Current aircraft and all airports as one marker list."""
    return G.map_markers(_pos(spark, root), _airports(spark, root), country, callsign)


MAP_MARKERS_SQL = """
SELECT 'aircraft' AS layer, callsign AS label, longitude, latitude, geo_altitude AS altitude
FROM flight_positions WHERE ingestion_time = (SELECT max(ingestion_time) FROM flight_positions)
UNION ALL
SELECT 'airport' AS layer, name AS label, longitude, latitude, elevation_value AS altitude FROM airports
"""


def avg_speed_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean ground speed per minute of ingestion, for the speed chart."""
    return T.avg_speed_over_time(_pos(spark, root))


AVG_SPEED_OVER_TIME_SQL = """
SELECT date_trunc('minute', ingestion_time) AS time_bucket, avg(velocity) AS avg_velocity
FROM flight_positions GROUP BY 1 ORDER BY 1
"""
