"""Create a Spark session and share it between independent actions."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing each expression's call site accounts for much of the plan-building time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Nearly all rows grouped during cleaning are distinct, so a first-level hash map just hashes them twice.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Streaming jobs reuse the same few hundred generated classes in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Per (session, config key) changed by `temporary_settings`: the original value, followed by each active override.
_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    app_name: str = "milepost", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, leaving master, memory and directories to the cluster."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings inside a `with` block and restore the previous values on exit.

    Contexts in different threads may exit in any order; the most recent active override takes precedence.
    """
    token = object()
    try:
        with _OVERRIDES_LOCK:
            for key, value in settings.items():
                _OVERRIDES.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                    token
                ] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _OVERRIDES_LOCK:
            for key in settings:
                _remove_override(spark, key, token)


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    overrides = _OVERRIDES.get((spark, key), {})
    if token not in overrides:
        return
    del overrides[token]
    *previous_values, value = overrides.values()
    if not previous_values:
        del _OVERRIDES[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
