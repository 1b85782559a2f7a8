"""Learned models over positions, trained and applied with Spark ML.

Training runs on pre-aggregated, weighted rows: reports are first grouped
into small feature bins (combined map-side), and the learners take the bin
counts as ``weightCol``.  An iterative learner then passes over thousands of
bins instead of every report, while scoring is still a narrow map over all
rows, so neither step gathers data on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspace.functions.geo import haversine_km, valid_location

GROUND_FEATURES = ["baro_altitude", "velocity", "vertical_rate"]
# Bin widths for training rows: metres, metres per second, metres per second.
GROUND_BINS = {"baro_altitude": 25.0, "velocity": 1.0, "vertical_rate": 0.5}


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def _features_present(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


@dataclass
class OnGroundModel:
    """A fitted on-ground classifier and its accuracy on the held-out rows."""

    model: PipelineModel
    held_out_accuracy: float
    held_out_rows: int


def train_on_ground_classifier(pos: DataFrame, seed: int = 7, held_out: float = 0.2) -> OnGroundModel:
    """Fit a random forest for ``on_ground`` from altitude, speed and climb rate.

    Labelled rows have a flag and finite features; a random ``held_out``
    share is kept aside to measure accuracy.
    """
    cond = F.col("on_ground").isNotNull()
    for c in GROUND_FEATURES:
        cond = cond & _finite(c)
    labelled = pos.where(cond).select(*GROUND_FEATURES, F.col("on_ground").cast("double").alias("label"))
    train, test = labelled.randomSplit([1.0 - held_out, held_out], seed=seed)
    binned = train.groupBy(
        *[(F.round(F.col(c) / F.lit(w)) * F.lit(w)).alias(c) for c, w in GROUND_BINS.items()], "label"
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=GROUND_FEATURES, outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="weight",
                               numTrees=20, maxDepth=8, seed=seed),
    ])
    model = pipeline.fit(binned)
    scored = model.transform(test)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return OnGroundModel(model=model, held_out_accuracy=float(stats["acc"] or 0.0), held_out_rows=int(stats["n"]))


def fill_on_ground(pos: DataFrame, fitted: OnGroundModel) -> DataFrame:
    """Predicted flag and probability of ``true`` for rows whose flag is missing."""
    missing = pos.where(F.col("on_ground").isNull() & _features_present(GROUND_FEATURES))
    feats = missing.select(
        "icao24",
        "ingestion_time",
        F.col("baro_altitude").alias("_stored_baro"),
        F.col("velocity").alias("_stored_velocity"),
        *[F.nanvl(F.col(c), F.lit(0.0)).alias(c) for c in GROUND_FEATURES],
    )
    scored = fitted.model.transform(feats)
    return scored.select(
        "icao24",
        "ingestion_time",
        F.col("_stored_baro").alias("baro_altitude"),
        F.col("_stored_velocity").alias("velocity"),
        (F.col("prediction") == F.lit(1.0)).alias("predicted_on_ground"),
        vector_to_array("probability")[1].alias("probability"),
    )


def _unit_vector(lat: str = "latitude", lon: str = "longitude"):
    phi, lmb = F.radians(lat), F.radians(lon)
    return [
        (F.cos(phi) * F.cos(lmb)).alias("x"),
        (F.cos(phi) * F.sin(lmb)).alias("y"),
        F.sin(phi).alias("z"),
    ]


def hotspot_clusters(pos: DataFrame, k: int = 20, seed: int = 11, max_iter: int = 30) -> DataFrame:
    """Traffic hotspots: k-means over airborne report positions on the unit sphere.

    Points are clustered as 3-D unit vectors, so clusters may straddle the
    antimeridian.  One row per non-empty cluster: its centre, reports,
    distinct aircraft and mean distance of its reports from the centre.
    """
    air = pos.where((F.col("on_ground") == F.lit(False)) & valid_location()).select(
        "icao24", "latitude", "longitude", *_unit_vector()
    )
    # Train on report counts per 0.1-degree cell, then assign every report.
    cells = (
        pos.where((F.col("on_ground") == F.lit(False)) & valid_location())
        .groupBy(F.round("latitude", 1).alias("latitude"), F.round("longitude", 1).alias("longitude"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .select("weight", *_unit_vector())
    )
    assembler = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features")
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", weightCol="weight")
    model = Pipeline(stages=[assembler, kmeans]).fit(cells)
    assigned = model.transform(air).withColumnRenamed("prediction", "cluster_id")
    summary = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct("icao24").alias("aircraft"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"), F.avg("z").alias("mz"),
    )
    centre = summary.select(
        "cluster_id", "positions", "aircraft",
        F.degrees(F.atan2("mz", F.sqrt(F.col("mx") ** 2 + F.col("my") ** 2))).alias("center_latitude"),
        F.degrees(F.atan2("my", F.col("mx"))).alias("center_longitude"),
    )
    spread = assigned.join(F.broadcast(centre.select("cluster_id", "center_latitude", "center_longitude")), "cluster_id")
    mean_km = spread.groupBy("cluster_id").agg(
        F.avg(haversine_km("latitude", "longitude", "center_latitude", "center_longitude")).alias("mean_distance_km")
    )
    return centre.join(mean_km, "cluster_id").select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        "center_latitude", "center_longitude", "positions", "aircraft", "mean_distance_km",
    )


OUTLIER_FEATURES = ["velocity", "vertical_rate"]
# Bin widths for training rows, in metres per second.
OUTLIER_BINS = {"velocity": 1.0, "vertical_rate": 0.5}


def altitude_outlier_scores(pos: DataFrame, seed: int = 5) -> DataFrame:
    """How unusual each report's barometric altitude is for its speed and climb rate.

    A random-forest regression learns the expected altitude from velocity
    and vertical rate; the score is the absolute residual divided by the
    median absolute residual, so 1 is typical and large values stand out.
    Reports without the inputs get NULL scores.
    """
    usable = _finite("baro_altitude") & _finite("velocity") & _finite("vertical_rate")
    # Train on the mean altitude per (speed, climb) bin, weighted by its reports.
    train = (
        pos.where(usable)
        .groupBy(*[(F.round(F.col(c) / F.lit(w)) * F.lit(w)).alias(c) for c, w in OUTLIER_BINS.items()])
        .agg(F.avg("baro_altitude").alias("baro_altitude"), F.count(F.lit(1)).cast("double").alias("weight"))
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=OUTLIER_FEATURES, outputCol="features"),
        RandomForestRegressor(labelCol="baro_altitude", featuresCol="features", weightCol="weight",
                              numTrees=20, maxDepth=8, seed=seed),
    ])
    model = pipeline.fit(train)
    rows = pos.select(
        "icao24", "ingestion_time", "baro_altitude", "velocity", "vertical_rate", usable.alias("_usable")
    )
    safe = rows.select(
        "*",
        F.when(F.col("_usable"), F.col("velocity")).otherwise(F.lit(0.0)).alias("_v"),
        F.when(F.col("_usable"), F.col("vertical_rate")).otherwise(F.lit(0.0)).alias("_vr"),
    )
    feats = safe.select(
        "icao24", "ingestion_time", "baro_altitude", "_usable",
        F.col("velocity").alias("_stored_velocity"), F.col("vertical_rate").alias("_stored_vr"),
        F.col("_v").alias("velocity"), F.col("_vr").alias("vertical_rate"),
    )
    predicted = model.transform(feats).select(
        "icao24", "ingestion_time", "baro_altitude",
        F.col("_stored_velocity").alias("velocity"), F.col("_stored_vr").alias("vertical_rate"),
        F.when(F.col("_usable"), F.col("prediction")).alias("expected_altitude"),
    )
    residual = F.abs(F.col("baro_altitude") - F.col("expected_altitude"))
    scale = predicted.agg(F.percentile_approx(residual, 0.5, 10_000)).scalar()
    return predicted.select(
        "*",
        (residual / F.greatest(scale, F.lit(1.0))).alias("score"),
    )

