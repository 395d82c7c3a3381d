"""SparkSession helpers and the recommended settings for this library."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow rows compress so well that the default of 1 MB leaves most cores idle in small stages.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_namespace_locks: WeakKeyDictionary = WeakKeyDictionary()


def build_session(
    app_name: str = "tablewright", settings: dict | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    Any other session gives the same results; these settings only affect performance and display.
    """
    config = RECOMMENDED_SETTINGS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def namespace_lock(spark: SparkSession) -> AbstractContextManager:
    """Return the lock guarding unqualified name resolution, which a session's threads share."""
    return _namespace_locks.setdefault(spark, RLock())


@contextmanager
def settings_restored(spark: SparkSession) -> Iterator[None]:
    """Restore the session's original configuration when the ``with`` block exits."""
    original_config = spark.conf.getAll
    try:
        yield
    finally:
        for key in {
            key for key, _ in original_config.items() ^ spark.conf.getAll.items()
        }:
            if key in original_config:
                spark.conf.set(key, original_config[key])
            else:
                spark.conf.unset(key)


@contextmanager
def without_temporary_views(
    spark: SparkSession, names: Iterable[str]
) -> Iterator[None]:
    """Drop the named temporary views so they cannot shadow tables, and restore them on exit."""
    lowercase_names = {name.lower() for name in names}
    temp_views = [
        view.viewName for view in spark.sql("SHOW VIEWS").collect() if view.isTemporary
    ]
    saved_views = {
        name: spark.table(name)
        for name in temp_views
        if name.lower() in lowercase_names
    }
    for name in saved_views:
        spark.catalog.dropTempView(name)
    try:
        yield
    finally:
        for name, df in saved_views.items():
            df.createOrReplaceTempView(name)


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's memory and disk."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")
