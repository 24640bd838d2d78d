"""SparkSession setup for the CLI and tests, plus helpers for concurrent actions and broadcast variables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings don't affect results: the library returns the same rows on any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up unreferenced checkpoints; long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One scoring run generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Checkpointed rows and the forest's histograms go through this serializer. Its buffer must hold a stored forest.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryo.classesToRegister": "org.apache.spark.sql.catalyst.expressions.UnsafeRow",
    "spark.kryoserializer.buffer.max": "1g",
}

# In local mode the inputs are small files, and throughput matters more than short GC pauses.
# Pre-sizing the heap and metaspace avoids the full GCs that the JVM would run while growing them.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=10 -XX:MetaspaceSize=512m"
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by `spark-submit`, or in local mode with `local_cores` cores."""
    builder = SparkSession.builder.appName("quickhook").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small stages don't leave the cluster idle.

    Results are returned in the order of `actions`. The caller's job group and scheduler pool are inherited.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value with its class definitions. Spark pickles those by reference, but executors lack this package."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)
