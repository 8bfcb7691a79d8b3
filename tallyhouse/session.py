"""Spark session defaults, and helpers for configuration, caching and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results, so the library also runs on an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression slows down short loads.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Spark's default buffers are sized for small rows. With full documents, each grows to tens of
# megabytes, much of it off-heap, and executors retain that memory across stages. None of these
# settings truncates a row.
TEXT_BUFFER_SETTINGS = {
    # Both the JVM and the Python worker hold each Arrow batch, and the worker's arrays are many
    # times the batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Every thread that does a vectored read of a local file retains a native buffer.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Master and sizing come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        )
    }


def limit_text_buffers(spark: SparkSession) -> None:
    """Apply any `TEXT_BUFFER_SETTINGS` that are not already set on the session.

    They are not restored afterwards, because Spark reads them only when an action runs.
    """
    for name, value in get_unset_settings(spark, TEXT_BUFFER_SETTINGS).items():
        spark.conf.set(name, value)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks can be recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(spark: SparkSession, actions: Sequence[Callable[[], object]]) -> list:
    """Run independent actions concurrently to use otherwise idle cores, and return their results.

    All actions run to completion before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
