"""Spark session helpers and settings tuned for these jobs. The settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8000 bytes, which a stage over 79 columns easily exceeds. With this
# limit set, Spark splits the generated code instead of running it at half the speed.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    **WIDE_TABLE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lets Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("flowglass").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark`` overridden by ``settings``. The original is unchanged."""
    new_session = spark.newSession()
    for key, value in (
        dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
        | dict(settings)
    ).items():
        new_session.conf.set(key, value)
    return new_session


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
