"""Per-aircraft history and reference-table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airspace.operators import geo as G
from airspace.operators import logbook as L
from airspace.operators import outlines as O
from airspace.operators import quality as Q
from airspace.operators import reference as R
from airspace.operators import tracks as K
from airspace.plans.feeds import airport_messages
from airspace.sources.tables import read_table


def _pos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_positions")


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "aircraft_registry")


# Great-circle distance in km between (plat, plon) and (lat, lon), degrees.
_HAVERSINE = """2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
    power(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * power(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def aircraft_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft and UTC day: reports, airborne reports, first and last seen."""
    return K.aircraft_activity_daily(_pos(spark, root))


AIRCRAFT_ACTIVITY_DAILY_SQL = """
SELECT icao24, CAST(ingestion_time AS DATE) AS day, count(*) AS positions,
       count(*) FILTER (WHERE on_ground = false) AS airborne_positions,
       min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
FROM flight_positions WHERE icao24 IS NOT NULL GROUP BY 1, 2
"""


def emergency_squawks(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft that broadcast an emergency code, with first and last sighting per code."""
    return K.emergency_squawks(_pos(spark, root))


EMERGENCY_SQUAWKS_SQL = """
SELECT icao24, squawk, min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen, count(*) AS reports
FROM flight_positions WHERE icao24 IS NOT NULL AND squawk IN ('7500', '7600', '7700') GROUP BY 1, 2
"""


def flight_segments(spark: SparkSession, root: str) -> DataFrame:
    """Flight legs split at reporting gaps of more than 15 minutes."""
    return K.flight_segments(_pos(spark, root), 900.0)


FLIGHT_SEGMENTS_SQL = """
WITH d AS (
  SELECT icao24, ingestion_time AS t, count(*) AS n, count(*) FILTER (WHERE on_ground = false) AS a
  FROM flight_positions WHERE icao24 IS NOT NULL GROUP BY 1, 2),
g AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 900000000
                 THEN 1 ELSE 0 END AS s
  FROM d WINDOW w AS (PARTITION BY icao24 ORDER BY t)),
k AS (SELECT *, sum(s) OVER (PARTITION BY icao24 ORDER BY t ROWS UNBOUNDED PRECEDING) AS leg FROM g)
SELECT icao24, CAST(leg AS INTEGER) AS leg_no, min(t) AS start_time, max(t) AS end_time,
       CAST(sum(n) AS BIGINT) AS positions, CAST(sum(a) AS BIGINT) AS airborne_positions
FROM k GROUP BY 1, 2
"""


def distance_flown(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance covered per aircraft and UTC day."""
    return K.distance_flown(_pos(spark, root), 900.0)


DISTANCE_FLOWN_SQL = """
WITH l AS (
  SELECT icao24, ingestion_time AS t, longitude AS lon, latitude AS lat FROM flight_positions
  WHERE icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
o AS (
  SELECT *, lag(t) OVER w AS pt, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM l WINDOW w AS (PARTITION BY icao24 ORDER BY t, lon, lat))
SELECT icao24, CAST(t AS DATE) AS day, count(*) AS points,
       coalesce(sum(CASE WHEN pt IS NOT NULL AND epoch_us(t) - epoch_us(pt) <= 900000000
                         THEN """ + _HAVERSINE.format(lat1="plat", lon1="plon", lat2="lat", lon2="lon") + """ END), 0.0)
         AS distance_km
FROM o GROUP BY 1, 2
"""


def airport_movements(spark: SparkSession, root: str) -> DataFrame:
    """Takeoffs and landings from changes of the on-ground flag."""
    return K.airport_movements(_pos(spark, root))


AIRPORT_MOVEMENTS_SQL = """
WITH d AS (
  SELECT icao24, ingestion_time AS t, bool_and(on_ground) AS all_on, bool_or(on_ground) AS any_on
  FROM flight_positions WHERE icao24 IS NOT NULL AND on_ground IS NOT NULL GROUP BY 1, 2),
k AS (SELECT icao24, t, all_on AS s FROM d WHERE all_on = any_on),
l AS (SELECT *, lag(s) OVER (PARTITION BY icao24 ORDER BY t) AS ps FROM k)
SELECT icao24, t AS event_time, CASE WHEN s THEN 'landing' ELSE 'takeoff' END AS event
FROM l WHERE ps IS NOT NULL AND ps <> s
"""


def callsign_changes(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft that reported more than one callsign."""
    return Q.callsign_changes(_pos(spark, root))


CALLSIGN_CHANGES_SQL = """
WITH c AS (
  SELECT DISTINCT icao24, NULLIF(trim(callsign, ' '), '') AS c FROM flight_positions
  WHERE icao24 IS NOT NULL AND callsign IS NOT NULL)
SELECT icao24, count(*) AS n_callsigns, list_sort(list(c)) AS callsigns
FROM c WHERE c IS NOT NULL GROUP BY icao24 HAVING count(*) >= 2
"""


def aircraft_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft reported under more than one country of registration."""
    return Q.aircraft_country_conflicts(_pos(spark, root))


AIRCRAFT_COUNTRY_CONFLICTS_SQL = """
WITH c AS (
  SELECT DISTINCT icao24, origin_country FROM flight_positions
  WHERE icao24 IS NOT NULL AND origin_country IS NOT NULL)
SELECT icao24, count(*) AS n_countries, list_sort(list(origin_country)) AS countries
FROM c GROUP BY icao24 HAVING count(*) >= 2
"""


def unknown_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft seen in positions without a registry entry, with their report counts."""
    return R.unknown_aircraft(_pos(spark, root), _registry(spark, root))


UNKNOWN_AIRCRAFT_SQL = """
SELECT lower(icao24) AS icao24, count(*) AS positions FROM flight_positions
WHERE icao24 IS NOT NULL AND lower(icao24) NOT IN (SELECT lower(icao24) FROM aircraft_registry)
GROUP BY 1
"""


def traffic_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft and reports per continent and hour, via the country reference."""
    return R.traffic_by_continent(_pos(spark, root), read_table(spark, root, "country_codes"))


TRAFFIC_BY_CONTINENT_SQL = """
SELECT date_trunc('hour', p.ingestion_time) AS hour, c.continent,
       count(DISTINCT p.icao24) AS aircraft, count(*) AS positions
FROM flight_positions p LEFT JOIN country_codes c ON p.origin_country = c.country_name
GROUP BY 1, 2
"""


def traffic_by_aircraft_type(spark: SparkSession, root: str) -> DataFrame:
    """Active aircraft and reports per registry type code and UTC day."""
    return R.traffic_by_aircraft_type(_pos(spark, root), _registry(spark, root))


TRAFFIC_BY_AIRCRAFT_TYPE_SQL = """
SELECT CAST(p.ingestion_time AS DATE) AS day, r.typecode,
       count(DISTINCT lower(p.icao24)) AS aircraft, count(*) AS positions
FROM flight_positions p LEFT JOIN aircraft_registry r ON lower(p.icao24) = lower(r.icao24)
WHERE p.icao24 IS NOT NULL GROUP BY 1, 2
"""


def operator_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each operator's registered fleet beside the part of it seen, and its reports."""
    return R.operator_activity(_registry(spark, root), _pos(spark, root))


OPERATOR_ACTIVITY_SQL = """
WITH seen AS (
  SELECT lower(icao24) AS k, count(*) AS n FROM flight_positions WHERE icao24 IS NOT NULL GROUP BY 1)
SELECT r.operator_icao, count(*) AS fleet, count(s.n) AS active, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS positions
FROM aircraft_registry r LEFT JOIN seen s ON lower(r.icao24) = s.k
WHERE r.operator_icao IS NOT NULL GROUP BY 1
"""


def country_airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per reference country: its airports beside the registered aircraft seen."""
    return R.country_airport_traffic(
        read_table(spark, root, "country_codes"), read_table(spark, root, "airports"), _pos(spark, root)
    )


COUNTRY_AIRPORT_TRAFFIC_SQL = """
SELECT c.iso2, c.country_name, c.continent,
  (SELECT count(DISTINCT a.api_id) FROM airports a WHERE lower(trim(a.country, ' ')) = lower(c.iso2)) AS airports,
  (SELECT count(DISTINCT p.icao24) FROM flight_positions p WHERE p.origin_country = c.country_name) AS aircraft
FROM country_codes c
"""


def nearest_airport(spark: SparkSession, root: str) -> DataFrame:
    """Nearest stored airport to each aircraft in the latest batch."""
    return G.nearest_airport(_pos(spark, root), read_table(spark, root, "airports"))


NEAREST_AIRPORT_SQL = """
WITH p AS (
  SELECT row_number() OVER () AS rid, icao24, longitude, latitude FROM flight_positions
  WHERE ingestion_time = (SELECT max(ingestion_time) FROM flight_positions)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
a AS (
  SELECT api_id, latitude AS alat, longitude AS alon FROM airports
  WHERE api_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (
  SELECT p.rid, p.icao24, p.longitude, p.latitude, a.api_id,
         """ + _HAVERSINE.format(lat1="p.latitude", lon1="p.longitude", lat2="a.alat", lon2="a.alon") + """ AS distance_km
  FROM p, a),
r AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_km, api_id) AS k FROM d)
SELECT icao24, longitude, latitude, api_id, distance_km FROM r WHERE k = 1
"""


def callsign_operator_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per operator and day: reports of its aircraft flown under another callsign prefix."""
    return R.callsign_operator_mismatch(_pos(spark, root), _registry(spark, root))


CALLSIGN_OPERATOR_MISMATCH_SQL = """
WITH r AS (SELECT lower(icao24) AS k, min(operator_icao) AS operator_icao FROM aircraft_registry
           WHERE operator_icao IS NOT NULL GROUP BY 1),
p AS (SELECT lower(icao24) AS k, CAST(ingestion_time AS DATE) AS day, NULLIF(trim(callsign, ' '), '') AS c
      FROM flight_positions WHERE icao24 IS NOT NULL)
SELECT p.day, r.operator_icao, count(*) AS reports,
       count(*) FILTER (WHERE p.c IS NOT NULL AND NOT starts_with(p.c, r.operator_icao)) AS mismatched,
       CAST(count(*) FILTER (WHERE p.c IS NOT NULL AND NOT starts_with(p.c, r.operator_icao)) AS DOUBLE) / count(*) AS share
FROM p JOIN r ON p.k = r.k GROUP BY 1, 2
"""


def airport_proximity_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Reports and aircraft within 10 km of each airport, per UTC hour."""
    return G.airport_proximity_traffic(_pos(spark, root), read_table(spark, root, "airports"), 10.0)


AIRPORT_PROXIMITY_TRAFFIC_SQL = """
WITH a AS (
  SELECT api_id, latitude AS alat, longitude AS alon FROM (
    SELECT *, row_number() OVER (PARTITION BY api_id ORDER BY version DESC NULLS LAST,
             updated_at DESC NULLS LAST, latitude, longitude) AS k
    FROM airports WHERE api_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
  WHERE k = 1),
p AS (SELECT icao24, ingestion_time, latitude, longitude FROM flight_positions
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT a.api_id, date_trunc('hour', p.ingestion_time) AS hour, count(*) AS reports, count(DISTINCT p.icao24) AS aircraft
FROM p, a
WHERE """ + _HAVERSINE.format(lat1="p.latitude", lon1="p.longitude", lat2="a.alat", lon2="a.alon") + """ <= 10.0
GROUP BY 1, 2
"""


def close_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Airborne aircraft closer than 5 nautical miles and 1,000 feet at the same time."""
    return G.close_encounters(_pos(spark, root))


CLOSE_ENCOUNTERS_SQL = """
WITH p AS (
  SELECT DISTINCT ingestion_time AS t, lower(icao24) AS i, latitude AS lat, longitude AS lon, baro_altitude AS alt
  FROM flight_positions WHERE on_ground = false AND icao24 IS NOT NULL AND baro_altitude IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (
  SELECT a.t, a.i AS ai, b.i AS bi, abs(a.alt - b.alt) AS gap,
         """ + _HAVERSINE.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon") + """ AS km
  FROM p a JOIN p b ON a.t = b.t AND a.i < b.i AND abs(a.alt - b.alt) < 304.8)
SELECT t AS ingestion_time, ai AS icao24_a, bi AS icao24_b, min(km) AS distance_km, min(gap) AS altitude_gap_m
FROM d WHERE km < 9.26 GROUP BY ALL
"""


def route_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Flights and aircraft between each pair of airports."""
    return K.route_traffic(_pos(spark, root), read_table(spark, root, "airports"))


ROUTE_TRAFFIC_SQL = """
WITH p AS (
  SELECT icao24, ingestion_time AS t, on_ground, longitude AS lon, latitude AS lat,
         coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS located
  FROM flight_positions WHERE icao24 IS NOT NULL),
g AS (
  SELECT *, CASE WHEN epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY icao24 ORDER BY t)) <= 900000000
                 THEN 0 ELSE 1 END AS s FROM p),
k AS (SELECT *, sum(s) OVER (PARTITION BY icao24 ORDER BY t RANGE UNBOUNDED PRECEDING) AS leg FROM g),
f AS (
  SELECT icao24, leg, min((t, lon, lat)) FILTER (WHERE located) AS a, max((t, lon, lat)) FILTER (WHERE located) AS b
  FROM k GROUP BY 1, 2 HAVING bool_or(on_ground = false)),
e AS (SELECT DISTINCT unnest([a, b]) AS spot FROM f),
q AS (SELECT DISTINCT spot[2] AS lon, spot[3] AS lat FROM e WHERE spot IS NOT NULL),
d AS (
  SELECT q.lon, q.lat, r.api_id,
         """ + _HAVERSINE.format(lat1="q.lat", lon1="q.lon", lat2="r.latitude", lon2="r.longitude") + """ AS km
  FROM q JOIN airports r ON r.api_id IS NOT NULL AND r.latitude BETWEEN greatest(-90, q.lat - 0.1) AND least(90, q.lat + 0.1)
    AND r.longitude BETWEEN -180 AND 180),
n AS (SELECT lon, lat, min((km, api_id))[2] AS api_id FROM d WHERE km <= 10 GROUP BY 1, 2)
SELECT o.api_id AS origin_api_id, z.api_id AS destination_api_id, count(*) AS flights, count(DISTINCT icao24) AS aircraft
FROM f LEFT JOIN n o ON f.a[2] = o.lon AND f.a[3] = o.lat LEFT JOIN n z ON f.b[2] = z.lon AND f.b[3] = z.lat
GROUP BY 1, 2
"""


def airport_movement_log(spark: SparkSession, root: str) -> DataFrame:
    """Every takeoff and landing with its airport, described as the airport feed had it at that moment."""
    return L.airport_movement_log(_pos(spark, root), read_table(spark, root, "airports"), airport_messages(spark, root))


def flight_log(spark: SparkSession, root: str) -> DataFrame:
    """Every flight: from where to where, when and how far, with the aircraft's registry details."""
    return L.flight_log(_pos(spark, root), read_table(spark, root, "airports"), _registry(spark, root))


FLIGHT_LOG_SQL = """
WITH u AS (SELECT DISTINCT * REPLACE (lower(icao24) AS icao24) FROM flight_positions WHERE icao24 IS NOT NULL),
p AS (
  SELECT icao24, ingestion_time AS t, on_ground, NULLIF(trim(callsign, ' '), '') AS c, longitude AS lon, latitude AS lat,
         coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS located FROM u),
g AS (
  SELECT *, CASE WHEN epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY icao24 ORDER BY t)) <= 900000000
                 THEN 0 ELSE 1 END AS s FROM p),
k AS (SELECT *, sum(s) OVER (PARTITION BY icao24 ORDER BY t RANGE UNBOUNDED PRECEDING) AS leg FROM g),
m AS (
  SELECT icao24, leg, """ + _HAVERSINE.format(lat1="plat", lon1="plon", lat2="lat", lon2="lon") + """ AS km
  FROM (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon FROM k WHERE located
        WINDOW w AS (PARTITION BY icao24, leg ORDER BY t, lon, lat))),
x AS (SELECT icao24, leg, sum(km) AS km FROM m GROUP BY 1, 2),
c AS (
  SELECT icao24, leg, min((-n, c))[2] AS callsign
  FROM (SELECT icao24, leg, c, count(*) AS n FROM k WHERE c IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
f AS (
  SELECT icao24, leg, min(t) FILTER (WHERE on_ground = false) AS dep, max(t) FILTER (WHERE on_ground = false) AS arr,
         min((t, lon, lat)) FILTER (WHERE located) AS a, max((t, lon, lat)) FILTER (WHERE located) AS b
  FROM k GROUP BY 1, 2 HAVING bool_or(on_ground = false)),
e AS (SELECT DISTINCT unnest([a, b]) AS spot FROM f),
q AS (SELECT DISTINCT spot[2] AS lon, spot[3] AS lat FROM e WHERE spot IS NOT NULL),
d AS (
  SELECT q.lon, q.lat, r.api_id,
         """ + _HAVERSINE.format(lat1="q.lat", lon1="q.lon", lat2="r.latitude", lon2="r.longitude") + """ AS km
  FROM q JOIN airports r ON r.api_id IS NOT NULL AND r.latitude BETWEEN greatest(-90, q.lat - 0.1) AND least(90, q.lat + 0.1)
    AND r.longitude BETWEEN -180 AND 180),
n AS (SELECT lon, lat, min((km, api_id))[2] AS api_id FROM d WHERE km <= 10 GROUP BY 1, 2)
SELECT f.icao24, dep AS departure_time, arr AS arrival_time, c.callsign, o.api_id AS origin_api_id,
       z.api_id AS destination_api_id, coalesce(x.km, 0) AS distance_km, g.registration, g.typecode, g.operator
FROM f LEFT JOIN x ON f.icao24 = x.icao24 AND f.leg = x.leg LEFT JOIN c ON f.icao24 = c.icao24 AND f.leg = c.leg
LEFT JOIN n o ON f.a[2] = o.lon AND f.a[3] = o.lat LEFT JOIN n z ON f.b[2] = z.lon AND f.b[3] = z.lat
LEFT JOIN aircraft_registry g ON lower(g.icao24) = f.icao24
"""


def plausible_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Located reports of each flight leg without position jumps above 350 m/s."""
    return O.plausible_tracks(_pos(spark, root), 350.0)


def route_outlines(spark: SparkSession, root: str) -> DataFrame:
    """The few points of each flight leg that draw its route to within 1 km."""
    return O.route_outlines(_pos(spark, root), 1.0)
