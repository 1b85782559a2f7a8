"""Approximate reports: sketches in place of exact distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airspace.operators import approx as X
from airspace.operators import turnover as V
from airspace.plans.workspace import job_dir
from airspace.sources.tables import read_table, table_path


def _pos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_positions")


def approx_aircraft_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct aircraft per minute, within 5% of the exact count."""
    return X.approx_aircraft_per_minute(_pos(spark, root))


def approx_distinct_aircraft_by_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct aircraft per country and UTC day, within 5%."""
    return X.approx_distinct_aircraft_by_country_day(_pos(spark, root))


def approx_velocity_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile ground speed per country, within 1% rank error."""
    return X.approx_velocity_quantiles_by_country(_pos(spark, root))


def approx_top_callsigns(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent trimmed callsigns and their report counts."""
    return X.approx_top_callsigns(_pos(spark, root))


def fleet_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft that returned, arrived or left per country and day, from stored summaries of each day."""
    path = f"{job_dir(spark, 'fleet_turnover', table_path(root, 'flight_positions'))}/days"
    V.add_new_days(_pos(spark, root), path)
    return V.fleet_turnover(V.read_summaries(spark, path))


FLEET_TURNOVER_SQL = """
WITH s AS (SELECT DISTINCT CAST(ingestion_time AS DATE) AS day, origin_country AS c, icao24 AS i
           FROM flight_positions WHERE origin_country IS NOT NULL AND icao24 IS NOT NULL),
b AS (SELECT CAST(day + INTERVAL 1 DAY AS DATE) AS day, c, i FROM s
      WHERE day < (SELECT CAST(max(ingestion_time) AS DATE) FROM flight_positions)),
u AS (SELECT coalesce(s.day, b.day) AS day, coalesce(s.c, b.c) AS c, s.i AS now, b.i AS was
      FROM s FULL JOIN b ON s.day = b.day AND s.c = b.c AND s.i = b.i)
SELECT day, c AS origin_country, count(*) FILTER (WHERE now IS NOT NULL AND was IS NOT NULL) AS returned,
       count(*) FILTER (WHERE was IS NULL) AS arrived, count(*) FILTER (WHERE now IS NULL) AS departed
FROM u GROUP BY 1, 2
"""
