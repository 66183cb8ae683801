"""A Spark session with settings suited to the close at scale.

Only settings the cluster or ``spark-submit`` has not set are applied, so
a deployment's own configuration always wins.
"""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Adaptive execution re-plans from runtime sizes: it coalesces small shuffle
# partitions, splits skewed ones in joins, and sizes partitions for memory.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def close_session(app_name: str = "closekit") -> SparkSession:
    """The active session, or a new one with the defaults above where unset."""
    conf = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in DEFAULTS.items():
        if not conf.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()
