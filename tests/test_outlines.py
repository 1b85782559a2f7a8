"""Plausible tracks and route outlines, checked against their definitions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airspace.operators import outlines
from airspace.plans import dashboard, fleet
from tests.compare import norm


def _km(a: tuple, b: tuple) -> float:
    """Haversine distance of two (longitude, latitude) points in degrees."""
    (lo1, la1), (lo2, la2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _most(points: list[tuple]) -> int:
    """The size of the largest plausible subset of (seconds, longitude, latitude) points, over all pairs."""
    best = []
    for j, (t, *at) in enumerate(points):
        best.append(1 + max((best[i] for i in range(j) if _km(points[i][1:], at) <= 0.35 * (t - points[i][0] + 10)), default=0))
    return max(best)


def test_longest_chain_equals_all_pairs(monkeypatch):
    monkeypatch.setattr(outlines, "_BLOCK", 3)
    rng = random.Random(2)
    for _ in range(150):
        points = sorted((10.0 * rng.randint(0, 40), rng.choice([0.0, 0.0, 0.03, 1.0, 1.01, 179.99]), 50.0) for _ in range(rng.randint(1, 40)))
        places = Counter(points)
        t, lon, lat = np.array(sorted(places)).T
        weight = np.array([places[p] for p in sorted(places)])
        kept = outlines.longest_chain(t, np.radians(lat), np.radians(lon), weight, 0.35)
        chain = [p for p, k in zip(sorted(places), kept, strict=True) if k]
        assert weight[kept].sum() == _most(points)
        assert all(_km(a[1:], b[1:]) <= 0.35 * (b[0] - a[0] + 10) + 1e-9 for a, b in zip(chain, chain[1:], strict=False))


def _legs(rows) -> list[list]:
    """Reports of one aircraft each, in order, cut at gaps above 900 seconds."""
    found, by_aircraft = [], defaultdict(list)
    for r in rows:
        by_aircraft[r["icao24"]].append(r)
    for reports in by_aircraft.values():
        reports.sort(key=lambda r: (r["us"], r["longitude"], r["latitude"]))
        for r in reports:
            if found and found[-1][-1]["icao24"] == r["icao24"] and r["us"] - found[-1][-1]["us"] <= 900_000_000:
                found[-1].append(r)
            else:
                found.append([r])
    return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _located(df):
    ok = "icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    return df.where(ok).withColumn("us", F.unix_micros("ingestion_time")).collect()


def test_plausible_tracks_keep_as_much_as_possible(spark, root):
    """One report in about a hundred is moved to the other side of the equator for this test."""
    stored = spark.read.parquet(f"{root}/flight_positions.parquet")
    moved = F.when(F.pmod(F.xxhash64("icao24", "ingestion_time"), F.lit(97)) == 0, -F.col("latitude")).otherwise(F.col("latitude"))
    positions = stored.withColumn("latitude", moved)
    given, kept = _located(positions), _located(outlines.plausible_tracks(positions))
    assert not Counter(tuple(map(norm, r)) for r in kept) - Counter(tuple(map(norm, r)) for r in given)
    held = Counter((r["icao24"], r["us"]) for r in kept)
    for leg in _legs(given):
        assert sum(held[k] for k in {(r["icao24"], r["us"]) for r in leg}) == _most([(r["us"] / 1e6, r["longitude"], r["latitude"]) for r in leg])
    assert 0 < len(kept) < len(given)


def _from_arc(p: tuple, a: tuple, b: tuple) -> float:
    """Distance from an arc, by searching along it."""
    def unit(q):
        lon, lat = map(math.radians, q)
        return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])

    a, b, p = unit(a), unit(b), unit(p)
    low, high = 0.0, 1.0
    for _ in range(60):  # the distance to points along the chord has one minimum
        u, v = low + (high - low) / 3, high - (high - low) / 3
        du, dv = ((lambda q: np.linalg.norm(q / np.linalg.norm(q) - p))(a + (b - a) * w) for w in (u, v))
        low, high = (low, v) if du <= dv else (u, high)
    q = a + (b - a) * low
    return 2 * 6371.0 * math.asin(np.linalg.norm(q / np.linalg.norm(q) - p) / 2)


@pytest.mark.parametrize("shape", ["curve", "date line", "there and back", "one place"])
def test_outline_keeps_the_bound_and_nothing_to_spare(shape):
    rng = random.Random(3)
    track = [(10 + i * 0.02 + rng.gauss(0, 0.004), 50 + math.sin(i / 15) * 0.3) for i in range(120)]
    if shape == "date line":
        track = [((lon + 169 + 180) % 360 - 180, lat) for lon, lat in track]
    if shape == "there and back":
        track += track[::-1]
    if shape == "one place":
        track = [(10.0, 50.0)] * 5
    lon, lat = np.radians(np.array(track)).T
    line = outlines.outline(lat, lon, 1.0).tolist()
    assert line[0] == 0 and line[-1] == len(track) - 1 and len(line) < len(track) / 2

    def worst(i: int, j: int) -> float:
        return max((_from_arc(track[k], track[i], track[j]) for k in range(i + 1, j)), default=0.0)

    assert all(worst(i, j) <= 1.0 + 1e-6 for i, j in zip(line, line[1:], strict=False))
    assert all(worst(i, j) > 1.0 - 1e-6 for i, j in zip(line, line[2:], strict=False))


def test_route_outlines_are_parts_of_the_tracks(spark, root):
    tracks = {}
    for r in sorted(_located(dashboard.flight_tracks(spark, root)), key=lambda r: -r["seq"]):
        tracks[r["icao24"], r["us"]] = r
    got = {(r["icao24"], r["us"]): r for r in _located(fleet.route_outlines(spark, root))}
    numbers = Counter()
    for leg in _legs(tracks.values()):
        numbers[leg[0]["icao24"]] += 1
        kept = [got.pop((r["icao24"], r["us"]), None) for r in leg]
        assert kept[0] and kept[-1]
        for r, k in zip(leg, kept, strict=True):
            assert k is None or (k["leg_no"], norm(k["geo_altitude"])) == (numbers[r["icao24"]], norm(r["geo_altitude"]))
    assert not got

