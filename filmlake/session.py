"""SparkSession helpers. The library accepts any session and never modifies its configuration."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Local mode runs many short tasks, for which the default memory page size is unnecessarily large.
_LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def start_session(
    *, local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session configured by ``spark-submit``, or a local-mode one if ``local_cores`` is set."""
    conf = dict(_SETTINGS)
    if local_cores:
        conf.update(_LOCAL_SETTINGS)
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    return (
        SparkSession.builder.appName("filmlake")
        .config(map={**conf, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with the configuration of ``spark``, overridden by ``settings``."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # getAll also lists cluster settings that were supplied too late to take effect. Those cannot be set.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a cloned session's DataFrame to ``spark`` via a union, which inherits its left input's session."""
    return spark.range(0).select().limit(0).unionByName(df, allowMissingColumns=True)
