"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from airspace.functions.text import clean_callsign
from airspace.functions.timeparts import utc_day, utc_minute
from airspace.operators import turnover
from airspace.plans import estimates
from tests.compare import assert_same, duck


def _pos(spark, root):
    return spark.read.parquet(f"{root}/flight_positions.parquet")


def _within(est, exact, rel):
    return est == exact if exact == 0 else abs(est - exact) <= rel * exact


def test_distinct_per_minute_within_five_percent(spark, odd):
    exact = dict(_pos(spark, odd).groupBy(utc_minute("ingestion_time")).agg(F.count_distinct("icao24")).collect())
    got = dict((r[0], r[1]) for r in estimates.approx_aircraft_per_minute(spark, odd).collect())
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k], 0.05) for k in exact)


def test_distinct_per_country_day_within_five_percent(spark, odd):
    pos = _pos(spark, odd).where(F.col("origin_country").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in pos.groupBy(utc_day("ingestion_time"), "origin_country").agg(F.count_distinct("icao24")).collect()}
    got = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_aircraft_by_country_day(spark, odd).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k], 0.05) for k in exact)


def test_quantiles_are_values_within_rank_error(spark, odd):
    pos = _pos(spark, odd).where(F.col("origin_country").isNotNull() & F.col("velocity").isNotNull())
    values = {}
    for c, v in pos.select("origin_country", "velocity").collect():
        values.setdefault(c, []).append(v)
    for r in estimates.approx_velocity_quantiles_by_country(spark, odd).collect():
        vals = sorted(values[r["origin_country"]])
        n = len(vals)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert est in vals
            target = q * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_callsigns_bounds(spark, odd):
    calls = _pos(spark, odd).select(clean_callsign("callsign").alias("c")).where(F.col("c").isNotNull())
    exact = dict(calls.groupBy("c").count().collect())
    n = sum(exact.values())
    got = dict((r[0], r[1]) for r in estimates.approx_top_callsigns(spark, odd).collect())
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    assert all(abs(got[c] - exact[c]) <= 0.0025 * n for c in got)


def test_fleet_turnover_adds_days_without_old_positions(spark, odd, tmp_path):
    """The second run sees only the last stored day and later ones, and ends with the same summaries."""
    pos, path = _pos(spark, odd), str(tmp_path / "days")
    days = sorted(r[0] for r in pos.select(utc_day("ingestion_time")).distinct().collect())
    turnover.add_new_days(pos.where(utc_day("ingestion_time") <= F.lit(days[2])), path)
    turnover.add_new_days(pos.where(utc_day("ingestion_time") >= F.lit(days[2])), path)
    got = turnover.fleet_turnover(turnover.read_summaries(spark, path))
    assert_same(got, duck(odd), estimates.FLEET_TURNOVER_SQL)


def test_large_fleets_stay_within_five_percent(spark):
    """Made-up fleets of 60,000 aircraft on two days, half of them the same."""
    start = F.timestamp_seconds(F.lit(1_772_409_600) + F.col("day") * 86_400)
    ids = spark.range(60_000).withColumn("day", F.explode(F.array(F.lit(0), F.lit(1))))
    pos = ids.select((F.col("id") + 30_000 * F.col("day")).cast("string").alias("icao24"), F.lit("X").alias("origin_country"), start.alias("ingestion_time"))
    second = turnover.fleet_turnover(turnover.day_summaries(pos).withColumn("day", F.to_date("day"))).orderBy("day").collect()[1]
    assert all(abs(second[c] - 30_000) <= 0.05 * 90_000 for c in ("returned", "arrived", "departed"))
