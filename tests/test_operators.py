"""Operator edge cases on small made-up tables, and property tests of the ordered scans."""

from __future__ import annotations

import datetime as dt

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from airspace.operators import traffic as T
from airspace.operators.sequence import previous_in_key, running_sum
from airspace.schemas import POSITION_SCHEMA

T0 = dt.datetime(2026, 3, 2, 23, 59, 50, tzinfo=dt.timezone.utc)
# Naive UTC instants, as Spark returns them to Python in a UTC session.
NAIVE0 = T0.replace(tzinfo=None)


def _pos(spark, rows):
    """Made-up position rows: (icao24, callsign, country, on_ground, seconds after T0)."""
    full = [
        (i, c, k, 1.0, 2.0, 100.0, g, 50.0, 0.0, 0.0, 110.0, "1200", False, 0, T0 + dt.timedelta(seconds=s))
        for i, c, k, g, s in rows
    ]
    return spark.createDataFrame(full, POSITION_SCHEMA)


def test_on_ground_ratio_counts_null_as_not_on_ground(spark):
    pos = _pos(spark, [("a", "X", "C", True, 0), ("b", "X", "C", False, 0), ("c", "X", "C", None, 0), ("d", "X", "C", None, 0)])
    assert T.on_ground_ratio(pos).first()[0] == 25.0
    assert T.on_ground_ratio(pos.limit(0)).first()[0] is None


def test_latest_batch_keeps_duplicates_and_latest_per_aircraft_picks_one(spark):
    pos = _pos(spark, [("a", "X2", "C", False, 10), ("a", "X1", "C", False, 10), ("b", "Y", "D", False, 0)])
    assert T.latest_snapshot(pos).count() == 2
    rows = T.latest_per_aircraft(pos).collect()
    assert [(r["icao24"], r["callsign"]) for r in rows] == [("a", "X1")]
    assert T.latest_snapshot(pos, country="D").count() == 0


def test_pickers_keep_null_and_empty_as_specified(spark):
    pos = _pos(spark, [("a", None, None, True, 0), ("b", "", "", True, 0), ("c", "Z", "Z", True, 0)])
    assert [r[0] for r in T.distinct_countries(pos).collect()] == ["", "Z", None]
    assert [r[0] for r in T.distinct_callsigns(pos).collect()] == ["", "Z"]


def test_active_flights_counts_airborne_in_latest_batch(spark):
    pos = _pos(spark, [("a", "X", "C", False, 10), ("a", "X", "C", False, 10), ("b", "X", "C", None, 10),
                       ("c", "X", None, False, 10), ("d", "X", "C", False, 0)])
    got = {r[0]: r[1] for r in T.active_flights_by_country(pos).collect()}
    assert got == {"C": 1, None: 1}


times = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(min_value=0, max_value=3 * 86400 // 600)),
    min_size=1, max_size=40, unique=True,
)


@settings(max_examples=12, deadline=None, phases=(Phase.explicit, Phase.reuse, Phase.generate))
@given(times, st.lists(st.integers(min_value=0, max_value=5), min_size=40, max_size=40))
def test_previous_and_running_sum_match_python(spark, keyed_times, weights):
    rows = [(k, NAIVE0 + dt.timedelta(seconds=600 * s), weights[i]) for i, (k, s) in enumerate(keyed_times)]
    df = spark.createDataFrame(rows, "k string, t timestamp, w long")
    prev = previous_in_key(df, ["k"], "t", ["w"])
    run = running_sum(df, ["k"], "t", "w", "cum")
    got_prev = {(r["k"], r["t"]): (r["prev_t"], r["prev_w"]) for r in prev.collect()}
    got_run = {(r["k"], r["t"]): r["cum"] for r in run.collect()}
    for k in {r[0] for r in rows}:
        series = sorted((t, w) for kk, t, w in rows if kk == k)
        total = 0
        for i, (t, w) in enumerate(series):
            total += w
            assert got_run[(k, t)] == total
            assert got_prev[(k, t)] == ((series[i - 1][0], series[i - 1][1]) if i else (None, None))
