"""Analytics over the position table: snapshots, pickers, counts and rankings.

``pos`` is a DataFrame with the fifteen position columns.  Distinct counts
are exact; Spark plans them as a two-level aggregation, combining map-side
on (group, aircraft) before the shuffle, so one busy aircraft or minute
never funnels into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airspace.functions.ordering import first_per_key
from airspace.functions.timeparts import seconds_between, utc_hour, utc_minute
from airspace.operators.sequence import previous_in_key
from airspace.schemas import POSITION_COLUMNS

ALL = "All"


def _by_aircraft(df: DataFrame) -> DataFrame:
    """Sort by ``icao24`` (NULLs last), with time and position as tiebreaks.

    The order among equal ``icao24`` is free, but a global sort range-
    partitions on the whole sort key: the tiebreaks let Spark split one
    very busy aircraft over many tasks instead of one.
    """
    return df.orderBy(
        F.asc_nulls_last("icao24"), F.asc("ingestion_time"), F.asc_nulls_last("longitude"),
        F.asc_nulls_last("latitude"),
    )


def _active(value: str | None) -> bool:
    return value is not None and value != ALL


def filter_selection(pos: DataFrame, country: str | None = None, callsign: str | None = None) -> DataFrame:
    """Exact match on ``origin_country`` and ``callsign``; ``None`` or ``'All'`` skips a filter.

    Values are bound as literals, so quotes are plain text, and padding and
    case matter.  A row with NULL in a filtered column never matches.
    """
    if _active(country):
        pos = pos.where(F.col("origin_country") == F.lit(country))
    if _active(callsign):
        pos = pos.where(F.col("callsign") == F.lit(callsign))
    return pos


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with NULL in any of ``cols``; empty strings stay."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def latest_ingestion_time(pos: DataFrame) -> DataFrame:
    """One row with the largest ``ingestion_time`` (NULL on an empty table)."""
    return pos.agg(F.max("ingestion_time").alias("latest_ingestion_time"))


def latest_batch(pos: DataFrame) -> DataFrame:
    """Rows of the most recent batch, unsorted.

    The maximum is an uncorrelated scalar subquery, so the equality is a plain
    filter: no shuffle touches the position rows, and Parquet row-group
    statistics on ``ingestion_time`` let the scan skip older data.
    """
    latest = pos.agg(F.max("ingestion_time")).scalar()
    return pos.where(F.col("ingestion_time") == latest)


def latest_snapshot(pos: DataFrame, country: str | None = None, callsign: str | None = None) -> DataFrame:
    """All rows of the table-wide latest batch that pass the selection, by ``icao24``.

    The latest time ignores the selection: an aircraft missing from the last
    batch gives no row.
    """
    rows = filter_selection(latest_batch(pos), country, callsign)
    return _by_aircraft(rows.select(*POSITION_COLUMNS))


LATEST_PER_AIRCRAFT_COLUMNS = [
    "icao24", "callsign", "origin_country", "longitude", "latitude",
    "baro_altitude", "velocity", "ingestion_time",
]


def latest_per_aircraft(pos: DataFrame, country: str | None = None, callsign: str | None = None) -> DataFrame:
    """One row per aircraft (NULL one group) from the latest batch.

    Among an aircraft's rows, the smallest by callsign, origin_country,
    longitude, latitude, baro_altitude, velocity wins, ascending with NULLs
    last.
    """
    rows = filter_selection(latest_batch(pos), country, callsign)
    order = [(c, "asc") for c in LATEST_PER_AIRCRAFT_COLUMNS[1:7]]
    best = first_per_key(rows, ["icao24"], order, payload=LATEST_PER_AIRCRAFT_COLUMNS[1:])
    return best.select(*LATEST_PER_AIRCRAFT_COLUMNS).orderBy(F.asc_nulls_last("icao24"))


def position_history(pos: DataFrame, country: str | None = None, callsign: str | None = None) -> DataFrame:
    """Every row that passes the selection, at any time, ordered by ``icao24`` (NULLs last)."""
    return _by_aircraft(filter_selection(pos, country, callsign).select(*POSITION_COLUMNS))


def position_sample(pos: DataFrame, n: int = 50) -> DataFrame:
    """Any ``n`` rows as stored (a raw table panel)."""
    return pos.select(*POSITION_COLUMNS).limit(n)


def aircraft_per_minute(pos: DataFrame) -> DataFrame:
    """Exact distinct ``icao24`` per UTC minute of ingestion, ascending."""
    return (
        pos.groupBy(utc_minute("ingestion_time").alias("time_bucket"))
        .agg(F.count_distinct("icao24").alias("nb_avions"))
        .orderBy("time_bucket")
    )


def avg_speed_over_time(pos: DataFrame) -> DataFrame:
    """Mean ground speed per UTC minute of ingestion, ascending."""
    return (
        pos.groupBy(utc_minute("ingestion_time").alias("time_bucket"))
        .agg(F.avg("velocity").alias("avg_velocity"))
        .orderBy("time_bucket")
    )


def on_ground_ratio(pos: DataFrame) -> DataFrame:
    """Percentage of all rows with ``on_ground`` true; NULL counts as not on the ground."""
    flag = F.when(F.col("on_ground"), F.lit(1.0)).otherwise(F.lit(0.0))
    return pos.agg((F.avg(flag) * F.lit(100.0)).alias("avg_onground_ratio"))


def distinct_countries(pos: DataFrame) -> DataFrame:
    """Distinct ``origin_country`` values, NULL included and sorted last."""
    return pos.select("origin_country").distinct().orderBy(F.asc_nulls_last("origin_country"))


def distinct_callsigns(pos: DataFrame) -> DataFrame:
    """Distinct non-NULL ``callsign`` values exactly as stored, ascending."""
    return drop_null_keys(pos.select("callsign"), ["callsign"]).distinct().orderBy("callsign")


def table_row_count(table: DataFrame) -> DataFrame:
    """One row with the table's row count."""
    return table.agg(F.count(F.lit(1)).alias("rows"))


def top_countries(pos: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` countries with the most distinct aircraft over all history.

    Ties go to the country first in code-point order.  The top-k runs as a
    bounded ``TakeOrderedAndProject`` over the per-country counts.
    """
    counts = (
        pos.where(F.col("origin_country").isNotNull())
        .groupBy(F.col("origin_country").alias("pays_origine"))
        .agg(F.count_distinct("icao24").alias("nombre_avions"))
    )
    return counts.orderBy(F.desc("nombre_avions"), F.asc("pays_origine")).limit(k)


def _airborne(c: str = "on_ground") -> Column:
    return F.col(c) == F.lit(False)


def active_flights_by_country(pos: DataFrame) -> DataFrame:
    """Distinct airborne aircraft per country (NULL a group) in the latest batch."""
    latest = latest_batch(pos).where(_airborne())
    return latest.groupBy("origin_country").agg(F.count_distinct("icao24").alias("active_flights"))


def flights_agg(pos: DataFrame) -> DataFrame:
    """Per UTC minute and country (NULL a group): distinct aircraft, reports, mean speed."""
    return pos.groupBy(
        utc_minute("ingestion_time").alias("time_bucket"), F.col("origin_country")
    ).agg(
        F.count_distinct("icao24").alias("aircraft"),
        F.count(F.lit(1)).alias("positions"),
        F.avg("velocity").alias("avg_velocity"),
    )


def snapshot_summary(pos: DataFrame) -> DataFrame:
    """Per ingestion batch: reports, distinct aircraft and airborne reports."""
    return pos.groupBy("ingestion_time").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct("icao24").alias("aircraft"),
        F.count(F.when(_airborne(), F.lit(1))).alias("airborne"),
    )


def feed_gaps(pos: DataFrame, min_gap_seconds: float = 60.0) -> DataFrame:
    """Pairs of consecutive distinct batch times more than ``min_gap_seconds`` apart.

    The distinct batch times form a small table, one row per batch; each is
    paired with its predecessor day by day (see ``sequence.previous_in_key``),
    so no single task has to sort the whole history.
    """
    times = pos.select("ingestion_time").distinct()
    paired = previous_in_key(times, [], "ingestion_time")
    gap = seconds_between("ingestion_time", "prev_ingestion_time")
    return paired.where(gap > F.lit(float(min_gap_seconds))).select(
        F.col("prev_ingestion_time").alias("gap_start"),
        F.col("ingestion_time").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def position_source_mix(pos: DataFrame) -> DataFrame:
    """Per UTC hour and country (NULL a group): reports per position source and their share.

    Sources are 0 ADS-B, 1 ASTERIX, 2 MLAT, 3 FLARM, NULL unknown.  The share
    window runs over the aggregated rows, at most five per group.
    """
    counts = pos.groupBy(utc_hour("ingestion_time").alias("hour"), "origin_country", "position_source").agg(
        F.count(F.lit(1)).alias("reports")
    )
    total = F.sum("reports").over(Window.partitionBy("hour", "origin_country"))
    return counts.withColumn("share", F.col("reports") / total)
