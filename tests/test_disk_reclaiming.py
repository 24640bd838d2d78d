"""Tests for reclaiming disk space from completed steps during a long-running job."""

import time
from pathlib import Path
from urllib.parse import urlsplit

from quickhook.sources import scratch


def test_unreferenced_checkpoint_is_deleted_while_job_runs(spark, monkeypatch):
    monkeypatch.setattr(scratch, "RECLAIM_SECONDS", 0.5)
    scratch_dir = Path(urlsplit(scratch.get_scratch_dir(spark)).path)
    retained_df = scratch.checkpoint(spark.range(10))
    existing_dirs = set(scratch_dir.glob("rdd-*"))
    temp_df = scratch.checkpoint(spark.range(20).repartition(2))
    (checkpoint_dir,) = set(scratch_dir.glob("rdd-*")) - existing_dirs
    with scratch.reclaiming_disk(spark):
        del temp_df
        deadline = time.monotonic() + 60
        while checkpoint_dir.exists() and time.monotonic() < deadline:
            time.sleep(0.1)
    assert not checkpoint_dir.exists() and retained_df.count() == 10
