"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on known hot keys are salted. Adaptive query execution handles any remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A training set's checkpoint is only needed for one fit.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many similar plans. These two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lossline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``spark-submit`` options and ``settings`` override them."""
    overrides = list((settings or {}).items())
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(overrides)
    )  # so a new conf sees spark-submit options
    conf = SparkConf().setAll(overrides)
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
