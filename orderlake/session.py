"""SparkSession setup and configuration tuned for this library's jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A load generates more classes than the default cache size of 100, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # The query plans are large, and adaptive query execution (AQE) regenerates their description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Joins rely on AQE to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # File sizes underestimate decompressed JSON, so larger broadcasts are decided from runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # JSON bodies compress more than 10x and are slow to parse, so even a small partition justifies a task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    app_name: str = "orderlake",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, applying ``DEFAULT_CONFIG`` for keys not set by the cluster or ``config``.

    Sizing, such as executors and shuffle partitions, is left to the cluster.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        # An identical previous value may be another thread's override, which that thread will revert.
        elif previous_value != value:
            spark.conf.set(key, previous_value)


@contextmanager
def meanwhile[T](spark: SparkSession, job: Callable[[], T]) -> Iterator[Future[T]]:
    """Run ``job`` in a background thread during a ``with`` block. On exit, wait for it and propagate its exception."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        yield future
        future.result()
