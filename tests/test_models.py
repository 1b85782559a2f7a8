"""Model jobs: held-out accuracy of the on-ground classifier, clusters, outlier scores."""

from __future__ import annotations

from pyspark.sql import functions as F

from airspace.operators import models as M
from airspace.plans import learning


def test_on_ground_classifier_accuracy_and_output(spark, sf001):
    pos = spark.read.parquet(f"{sf001}/flight_positions.parquet")
    fitted = M.train_on_ground_classifier(pos)
    assert fitted.held_out_rows > 0
    assert fitted.held_out_accuracy >= 0.97
    filled = learning.on_ground_classifier(spark, sf001)
    expected = pos.where(
        F.col("on_ground").isNull() & F.col("baro_altitude").isNotNull() & F.col("velocity").isNotNull()
        & F.col("vertical_rate").isNotNull()
    ).count()
    assert filled.count() == expected
    probs = [r["probability"] for r in filled.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_hotspots_cover_airborne_reports(spark, sf001):
    pos = spark.read.parquet(f"{sf001}/flight_positions.parquet")
    clusters = M.hotspot_clusters(pos, k=8).collect()
    airborne = pos.where(
        (F.col("on_ground") == F.lit(False)) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ).count()
    assert sum(r["positions"] for r in clusters) == airborne
    assert all(-90 <= r["center_latitude"] <= 90 and -180 <= r["center_longitude"] <= 180 for r in clusters)


def test_outlier_scores_rank_spikes_high(spark, sf001):
    pos = spark.read.parquet(f"{sf001}/flight_positions.parquet")
    scored = M.altitude_outlier_scores(pos)
    assert scored.count() == pos.count()
    spikes = scored.where((F.col("baro_altitude") > 20000) & F.col("score").isNotNull()).agg(F.avg("score")).first()[0]
    typical = scored.agg(F.percentile_approx("score", 0.5)).first()[0]
    if spikes is not None:
        assert spikes > typical
