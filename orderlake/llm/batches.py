"""Arrow batches of a bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession


def in_slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes``.

    What a task makes of a batch can be many times its size, so this bounds a worker's memory. Empty
    batches pass, and a single row may be larger. After the last one the worker, which may wait a while for
    its next task, gives back what it no longer uses.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * max_bytes // max(batch.nbytes, 1))
        for start in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let Spark send Python batches of ``size`` at most, in this session.

    By default a batch has 10,000 rows. Of whole documents that is so much that the buffers, and not the
    work, decide how much memory an executor needs.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
