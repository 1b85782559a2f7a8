"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog sketches that are exact for small groups,
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
mergeable aggregates, combined map-side, whose state does not grow with the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspace.functions.text import clean_callsign
from airspace.functions.timeparts import utc_day, utc_minute

# Sketch size as a power of two: a standard error of 0.65%.  The reports
# promise estimates within 5% of the exact count.  Small groups are kept as
# lists of hashes, so they are counted exactly and take little memory.
SKETCH_BITS = 14


def _distinct(c: str, bits: int) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(bits))), F.lit(0))

# percentile_approx accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_aircraft_per_minute(pos: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct aircraft per UTC minute of ingestion."""
    return pos.groupBy(utc_minute("ingestion_time").alias("time_bucket")).agg(
        _distinct("icao24", bits).alias("nb_avions")
    )


def approx_distinct_aircraft_by_country_day(pos: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct aircraft per UTC day and non-NULL country."""
    return (
        pos.where(F.col("origin_country").isNotNull())
        .groupBy(utc_day("ingestion_time").alias("day"), "origin_country")
        .agg(_distinct("icao24", bits).alias("aircraft"))
    )


def approx_velocity_quantiles_by_country(pos: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile ground speed per country, each an observed value."""
    q = F.percentile_approx("velocity", [0.5, 0.9, 0.99], accuracy)
    return (
        pos.where(F.col("origin_country").isNotNull() & F.col("velocity").isNotNull())
        .groupBy("origin_country")
        .agg(q.alias("q"))
        .select("origin_country", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_callsigns(pos: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Callsigns (trimmed) holding at least ``min_share`` of all reports, with their counts.

    Counts per callsign combine map-side, so the shuffle carries one partial
    count per callsign and task; the cut-off sits midway between the share
    that must be reported (1%) and the share that must not (0.5%).
    """
    calls = pos.select(clean_callsign("callsign").alias("callsign")).where(F.col("callsign").isNotNull())
    counts = calls.groupBy("callsign").agg(F.count(F.lit(1)).alias("reports"))
    total = calls.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("reports") >= total * F.lit(min_share))
