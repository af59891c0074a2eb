"""Stored linear model ensembles: weights plus the settings they were trained with."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_ensemble(weights: DataFrame, path: str, settings: dict) -> None:
    """Store ``(bag, feature, weight)`` as Parquet and the settings as one JSON row."""
    weights.select("bag", "feature", "weight").write.mode("overwrite").parquet(f"{path}/weights")
    spark = weights.sparkSession
    (spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "settings string")
     .coalesce(1).write.mode("overwrite").json(f"{path}/settings"))


def load_ensemble(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Load weights and settings; fails if any of the ``bags`` models is missing.

    Models that the settings list under ``zero_models`` have no weights to store.
    """
    settings = json.loads(spark.read.json(f"{path}/settings").first()["settings"])
    weights = spark.read.parquet(f"{path}/weights")
    present = {r["bag"] for r in weights.select("bag").distinct().collect()}
    expected = set(range(int(settings["bags"])))
    missing = expected - present - set(settings.get("zero_models", []))
    if missing:
        raise ValueError(f"ensemble at {path} is missing models for bags {sorted(missing)}")
    return weights.where(F.col("bag").isin(sorted(expected))), settings
