"""Measure the memory usage of Spark's Python workers through Linux's /proc filesystem."""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Callable
from pathlib import Path
from unittest import mock


def measure_worker_memory_growth(spark, job: Callable[[int], object], size: int) -> int:
    """Return the largest Python worker's peak RSS growth from `job(1)` to `job(size)`, in bytes."""
    # A unique environment makes Spark start new workers, so earlier jobs do not affect the result.
    worker_tag = uuid.uuid4().hex
    with mock.patch.dict(spark.sparkContext.environment, WORKER_MARK=worker_tag):
        job(1)
        baseline_bytes = _get_peak_memory_bytes(worker_tag)
        job(size)
        return _get_peak_memory_bytes(worker_tag) - baseline_bytes


def _get_peak_memory_bytes(worker_tag: str) -> int:
    peaks_kb = []
    for process_dir in Path("/proc").glob("[0-9]*"):
        with contextlib.suppress(OSError):
            if b"pyspark.daemon" not in (process_dir / "cmdline").read_bytes():
                continue
            if worker_tag.encode() in (process_dir / "environ").read_bytes():
                peaks_kb += re.findall(
                    r"VmHWM:\s+(\d+) kB", (process_dir / "status").read_text()
                )
    return max(map(int, peaks_kb)) << 10
