"""Convert whole files in Python workers, with memory usage independent of the file count."""

from __future__ import annotations

import contextlib
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BYTES_PER_BATCH, _FILES_PER_BATCH = 1 << 20, 256


@contextlib.contextmanager
def few_files_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for jobs in this context, unless the session already sets it.

    By default, each Python worker would hold up to 64 MB of files in memory at once. A file that
    exceeds the batch size is still sent whole.
    """
    with contextlib.ExitStack() as stack:
        if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(BATCH_BYTES_SETTING, _BYTES_PER_BATCH)
            stack.callback(spark.conf.unset, BATCH_BYTES_SETTING)
        yield


def convert_each_file(
    batches: Iterator[pa.Array], convert: Callable[[pa.Buffer | None], pa.Array]
) -> Iterator[pa.Array]:
    """Apply `convert`, which must return a single-element array, to each file in order.

    Spark may send thousands of files at once, and each may expand to many times its size, so
    results are yielded in small batches as soon as each batch is full.
    """
    for batch in batches:
        results, buffered_bytes = [], 0
        for count, content in enumerate(batch, start=1):
            results.append(convert(content.as_buffer()))
            buffered_bytes += results[-1].get_total_buffer_size()
            is_full = (
                buffered_bytes >= _BYTES_PER_BATCH or len(results) == _FILES_PER_BATCH
            )
            if is_full or count == len(batch):
                yield pa.concat_arrays(results) if len(results) > 1 else results[0]
                results, buffered_bytes = [], 0


def to_single_value_array(content: bytes, data_type: pa.DataType) -> pa.Array:
    """Wrap `content` in a single-element binary or string array without copying it."""
    offsets = pa.array([0, len(content)], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(data_type, 1, [None, offsets, pa.py_buffer(content)])
