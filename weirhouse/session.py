"""Recommended SparkSession configuration for these jobs. The library works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With the default factor of 5, AQE can miss a skewed key whose rows compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Also split skewed partitions in user-supplied SQL, at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid recompiling the same generated code on each iteration of a graph job.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "weirhouse", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options, overridden by ``options``."""
    conf = {**RECOMMENDED_OPTIONS, **(options or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
