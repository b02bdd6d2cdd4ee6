"""Spark session config, scratch storage in the checkpoint directory, and partition sizing."""

from __future__ import annotations

import contextlib
import contextvars
import functools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsieve.paths import HadoopPath

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MIN_BYTES_PER_TASK = 128 << 10

# A row may hold an entire file, so use small row groups and check their size from the first row.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}

_scratch_scope: contextvars.ContextVar[contextlib.ExitStack] = contextvars.ContextVar(
    "scratch"
)


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended config. The caller sets the master and resources."""
    return SparkSession.builder.appName("feedsieve").config(map=SESSION_SETTINGS)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path in the shared folder that `spark.checkpoint.dir` names."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_scratch_root()
    return f"{root.rstrip('/')}/feedsieve/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, outlive_scope: bool = False) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The table is private to this application and is deleted when it exits, or when
    the enclosing `scratch_scope` exits unless `outlive_scope` is set.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(scratch_dir)
    hadoop_path = HadoopPath(spark, scratch_dir)
    hadoop_path.remove_at_exit()
    if (scope := _scratch_scope.get(None)) and not outlive_scope:
        scope.callback(hadoop_path.remove_early)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in the block so that they do not accumulate."""
    with contextlib.ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and runs no tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    Waits for all steps to finish before raising any exception.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the broadcast join threshold."""
    return (
        _estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def on_all_cores(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition an input too small for Spark to split, to parallelize expensive per-row work.

    An input with a full split for every core is returned unchanged to avoid a large shuffle.
    """
    size = _estimate_size_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, math.ceil(size / _MIN_BYTES_PER_TASK))
    if (
        num_partitions < 2
        or size >= cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    ):
        return rows
    return rows.repartition(num_partitions, unique_column)


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@functools.cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="feedsieve-")
