"""Build a Spark session tuned for these jobs. Any session with adaptive query execution (AQE) enabled also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Each task writes to only a few partitions, so it can keep one writer open per partition and avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Ten schemas with several steps each exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, short queries spend much of their time in the default garbage collector and zeroing large memory pages.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.buffer.pageSize": "2m",
}


def build_session(
    app_name: str = "warchest",
    *,
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Without ``local_cores``, the master comes from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if local_cores:
        local_settings = {**LOCAL_SETTINGS, "spark.sql.shuffle.partitions": local_cores}
        builder = builder.master(f"local[{local_cores}]").config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()
