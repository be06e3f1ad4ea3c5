"""Apply Arrow functions to documents in chunks, so that task memory does not depend on input size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillworks.llm.arrays import chunk_by_size
from tillworks.sources.shipping import ship_library

CHUNK_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size at a few chunks, unless it is already set.

    With Spark's default batch size, documents take some hundred megabytes of off-heap buffers per task.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 7 * CHUNK_BYTES // 2)


def _chunk_slices(values: pa.Array) -> Iterator[slice]:
    is_list = pa.types.is_list(values.type)
    sizes = (
        pc.multiply(values.value_lengths(), 4) if is_list else pc.binary_length(values)
    )
    return chunk_by_size(sizes.fill_null(0).to_numpy(), CHUNK_BYTES)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``CHUNK_BYTES`` of ``text``. A larger document gets its own chunk."""
    for batch in batches:
        for chunk in _chunk_slices(batch["text"]):
            yield batch[chunk]


def apply_in_chunks(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
) -> Column:
    """Apply an Arrow function to a column of texts or token lists, one chunk at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _chunk_slices(batch):
                yield function(batch[chunk])

    prepare_tasks(spark)
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and projection that uses it.
    return arrow_udf(apply, result_type).asNondeterministic()(values)
