"""SparkSession factory with defaults tuned for the jobs. Correctness does not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from curbflow.workspace import is_local

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.metricsEnabled": "true",
    # Each stream has its own scheduler pool, so an ingestion backlog does not delay pricing.
    "spark.scheduler.mode": "FAIR",
    # Remove intermediate results from the shared checkpoint directory once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # This timestamp type has Parquet column statistics, which enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share and cache generated code so that concurrent streams do not recompile it for every micro-batch.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_or_create_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("curbflow").config(
        map={**DEFAULTS, **(extra_conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # Streams keep one state store per shuffle partition, and the default of 200 is too high for local mode.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
