"""Spark session configuration. The library works with any session; the CLI builds its own."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "reshapekit", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_SETTINGS`, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use when Spark cannot determine it automatically.

    This is the core count, except under dynamic allocation, where executors may not be up yet.
    """
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cores


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark``, using ``settings`` for unset keys."""
    session = spark.newSession()
    for key, value in {**settings, **spark.conf.getAll}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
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


def temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply defaults for unset session settings for the duration of a ``with`` block."""
    unset = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return overridden(spark, unset)
