"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import gc
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from quickhook.sources.schemas import Schema, to_ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Interval between forced GCs, which bounds how long files from a job's finished steps stay on disk.
RECLAIM_SECONDS = 10


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or posixpath.normpath(urlsplit(configured_dir).path) + "/" in current_dir
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quickhook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` for reuse and truncate the lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Row]:
    """Checkpoint `rows` and compute the named aggregate `metrics` in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *[F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    )
    return checkpoint(observed), Row(**observation.get)


@contextmanager
def reclaiming_disk(spark: SparkSession) -> Iterator[None]:
    """Run periodic driver GCs during a long block, so Spark deletes unreferenced shuffle files and checkpoints.

    The ContextCleaner detects them only after a driver GC, which an idle driver runs every 30 minutes.
    """
    stop_event = threading.Event()

    def collect_garbage() -> None:
        while not stop_event.wait(RECLAIM_SECONDS):
            gc.collect()
            spark._jvm.System.gc()

    gc_thread = threading.Thread(target=collect_garbage, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few rows (e.g. model coefficients) via Arrow, so reading it needs no Python worker."""
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
