"""Model-based jobs: on-ground classification, traffic hotspots, altitude outliers."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from airspace.operators import models as M
from airspace.plans.workspace import run_dir
from airspace.sources.tables import read_table, table_path


def _pos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_positions")


def on_ground_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Learn the on-ground flag, save the model and its held-out accuracy, fill missing flags."""
    pos = _pos(spark, root)
    fitted = M.train_on_ground_classifier(pos)
    work = run_dir(spark, "on_ground_classifier", table_path(root, "flight_positions"))
    fitted.model.write().save(f"{work}/model")
    report = {"held_out_accuracy": fitted.held_out_accuracy, "held_out_rows": fitted.held_out_rows}
    spark.createDataFrame([(json.dumps(report),)], "value string").write.text(f"{work}/metrics")
    return M.fill_on_ground(pos, fitted)


def hotspot_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Geographic traffic hotspots of airborne positions (k-means, k = 20)."""
    return M.hotspot_clusters(_pos(spark, root))


def altitude_outlier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every position report scored for how unusual its altitude is for its speed and climb."""
    return M.altitude_outlier_scores(_pos(spark, root))
