"""SparkSession helpers for the CLI, plus isolated sessions for iterative and streaming jobs."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint often, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # Iterations repeat the same few stages, so keep their compiled code in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Cluster size, shuffle partitions and ``spark.checkpoint.dir`` are left to ``spark-submit``.
    """
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the SQL config of ``spark`` plus ``settings``; ``spark`` is unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A second builder can leave application settings in a session, where they have no effect.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    # A session with its own class loader would recompile all generated code.
    session.conf.set("spark.sql.artifact.isolation.enabled", "false")
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the logical plan of ``df`` to the sibling session ``spark`` to run with its settings."""
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )
