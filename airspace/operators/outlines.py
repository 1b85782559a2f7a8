"""Tracks of flight legs without impossible jumps, and thinned out for drawing.

Both need a search over a whole leg, which no window can express.  Spark first
reduces a leg to its distinct places per batch time and deals the legs to
tasks, so a task holds a leg's points, at most a few for every batch, and never
its raw reports.  What comes back are only the points to drop or to keep.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspace.functions.geo import EARTH_RADIUS_KM, valid_location
from airspace.operators.reference import fits_broadcast
from airspace.operators.sequence import materialize
from airspace.operators.tracks import numbered_legs

#: Seconds between two batches of the feed.
BATCH_SECONDS = 10.0
_BLOCK = 64


def _distance_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Great-circle distances between points in radians."""
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(a, 0, 1)))


def longest_chain(seconds: np.ndarray, lat: np.ndarray, lon: np.ndarray, weight: np.ndarray, km_per_second: float) -> np.ndarray:
    """Which points, given in order and in radians, form the heaviest chain an aircraft can have flown.

    For each point, the heaviest chain that ends there is looked up among the
    points before it, from the latest backwards.  The search stops where no
    earlier chain can be heavier, for most points in the first block of them.
    """

    def can_follow(i, j) -> np.ndarray:
        return _distance_km(lat[i], lon[i], lat[j], lon[j]) <= km_per_second * (seconds[j] - seconds[i] + BATCH_SECONDS)

    count = len(seconds)
    if can_follow(np.arange(count - 1), np.arange(1, count)).all():
        return np.ones(count, bool)
    best, heaviest, before = weight.astype(np.int64), np.zeros(count, np.int64), np.full(count, -1)
    for j in range(count):
        found, stop, size = 0, j, _BLOCK
        while stop > 0 and heaviest[stop - 1] > found:
            i = np.arange(max(0, stop - size), stop)
            size *= 2
            chains = np.where(can_follow(i, j), best[i], 0)
            top = int(chains.argmax())
            if chains[top] > found:
                found, before[j] = int(chains[top]), i[top]
            stop = int(i[0])
        best[j] += found
        heaviest[j] = max(best[j], heaviest[j - 1] if j else 0)
    kept, at = np.zeros(count, bool), int(best.argmax())
    while at >= 0:
        kept[at] = True
        at = before[at]
    return kept


def plausible_tracks(pos: DataFrame, max_speed: float = 350.0, gap_seconds: float = 900.0) -> DataFrame:
    """Located reports without the jumps that no aircraft can have flown at ``max_speed`` metres a second.

    Of each leg, as many reports stay as possible: each can have been reached
    from the one before it, in order of time, longitude and latitude, with
    ``BATCH_SECONDS`` to spare.  Repeated reports stay or go together.
    """
    located = pos.where(F.col("icao24").isNotNull() & valid_location())
    places = located.groupBy("icao24", "ingestion_time", "longitude", "latitude").agg(F.count("*").alias("n"))
    spots = F.array_sort(F.collect_list(F.struct("longitude", "latitude", "n"))).alias("spots")
    legs = numbered_legs(materialize(places.groupBy("icao24", "ingestion_time").agg(spots)), gap_seconds)
    points = legs.select("icao24", "leg_no", "ingestion_time", F.unix_micros("ingestion_time").alias("us"), F.inline("spots"))

    def jumps(leg: pd.DataFrame) -> pd.DataFrame:
        leg = leg.sort_values(["us", "longitude", "latitude"], ignore_index=True)
        seconds = (leg["us"] - leg["us"].iloc[0]).to_numpy() / 1e6
        lat, lon = np.radians(leg["latitude"].to_numpy()), np.radians(leg["longitude"].to_numpy())
        gone = ~longest_chain(seconds, lat, lon, leg["n"].to_numpy(), max_speed / 1000)
        return leg.loc[gone, ["icao24", "us", "longitude", "latitude"]]

    dropped = materialize(points.drop("ingestion_time").groupBy("icao24", "leg_no").applyInPandas(jumps, "icao24 string, us long, longitude double, latitude double"))
    dropped = dropped.withColumn("ingestion_time", F.timestamp_micros("us")).drop("us")
    known = F.broadcast(dropped) if fits_broadcast(dropped) else dropped
    return located.join(known, ["icao24", "ingestion_time", "longitude", "latitude"], "left_anti").select(*pos.columns)


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cross product of two single vectors, without the overhead of numpy's general one."""
    (a0, a1, a2), (b0, b1, b2) = a.tolist(), b.tolist()
    return np.array([a1 * b2 - a2 * b1, a2 * b0 - a0 * b2, a0 * b1 - a1 * b0])


def _from_arc_km(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of unit vectors from the shortest arc between ``a`` and ``b``."""

    def apart(q: np.ndarray) -> np.ndarray:
        off = points - q
        return np.sqrt((off * off).sum(axis=1))

    chords = np.minimum(apart(a), apart(b))
    normal = _cross(a, b)
    size = math.sqrt(normal @ normal)
    if size >= 1e-12:  # else they are one place, or opposite ones without a shortest arc
        normal /= size
        beside = (points @ _cross(normal, a) >= 0) & (points @ _cross(b, normal) >= 0)
        # The chord to the nearest point of the whole circle, from the height above its plane.
        height = np.abs(points @ normal)
        across = height * np.sqrt(2 / (1 + np.sqrt(np.maximum(0, 1 - height * height))))
        chords = np.where(beside, across, chords)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, chords / 2))


def outline(lat: np.ndarray, lon: np.ndarray, max_error_km: float) -> np.ndarray:
    """The positions, in order, of the points (in radians) that outline a track.

    A stretch is split at the point farthest from its arc until all are near
    enough.  Points that turn out to be dispensable are then taken out.
    """
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    def errors(i: int, j: int) -> np.ndarray:
        return _from_arc_km(points[i + 1 : j], points[i], points[j])

    last = len(points) - 1
    kept, stretches = {0, last}, [(0, last)]
    while stretches:
        i, j = stretches.pop()
        off = errors(i, j)
        if len(off) and off.max() > max_error_km:
            middle = i + 1 + int(off.argmax())
            kept.add(middle)
            stretches += [(i, middle), (middle, j)]
    line, at = sorted(kept), 1
    while at < len(line) - 1:
        if errors(line[at - 1], line[at + 1]).max() <= max_error_km:
            del line[at]
            at = max(1, at - 1)  # its neighbours must be looked at anew
        else:
            at += 1
    return np.array(line)


def route_outlines(pos: DataFrame, max_error_km: float = 1.0, gap_seconds: float = 900.0) -> DataFrame:
    """The few points of each flight leg that a map needs to draw its route.

    Every point left out lies within ``max_error_km`` of the arc between the
    kept points around it, and no kept point but the ends could be left out.
    One place counts for each batch time: the smallest by longitude, latitude
    and altitude.
    """
    place = F.struct("longitude", "latitude", F.col("geo_altitude").isNull().alias("unknown"), "geo_altitude")
    per_time = pos.where(F.col("icao24").isNotNull() & valid_location()).groupBy("icao24", "ingestion_time").agg(F.min(place).alias("at"))
    legs = numbered_legs(materialize(per_time), gap_seconds).select(
        "icao24", F.col("leg_no").cast("int").alias("leg_no"), F.unix_micros("ingestion_time").alias("us"), "at.longitude", "at.latitude", "at.geo_altitude"
    )

    def thin(leg: pd.DataFrame) -> pd.DataFrame:
        leg = leg.sort_values("us", ignore_index=True)
        return leg.iloc[outline(np.radians(leg["latitude"].to_numpy()), np.radians(leg["longitude"].to_numpy()), max_error_km)]

    kept = legs.groupBy("icao24", "leg_no").applyInPandas(thin, legs.schema)
    return kept.select("icao24", "leg_no", F.timestamp_micros("us").alias("ingestion_time"), "longitude", "latitude", "geo_altitude")
