"""Helpers for running Python functions on size-bounded Arrow batches, regardless of row size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

MEGABYTE = 1 << 20

_OUTPUT_BYTES = 4 * MEGABYTE
_ROW_OVERHEAD = 512


def split_by_size[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], max_bytes: int
) -> Iterator[Batch]:
    """Recursively halve batches until each fits in ``max_bytes`` or is a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from split_by_size(
                (batch[: len(batch) // 2], batch[len(batch) // 2 :]), max_bytes
            )
        elif len(batch):
            yield batch


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _with_memory_release[Batch](
    task: Callable[[Iterator], Iterator[Batch]],
) -> Callable[[Iterator], Iterator[Batch]]:
    """Wrap a task to release unused memory to the operating system when it finishes.

    Spark reuses idle Python workers in later stages, and their allocators would otherwise retain their peak memory.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator[Batch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    return wrapper


def map_column(
    function: Callable[[pa.Array], Sequence],
    column: Column | str,
    result_type: str,
    max_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``function`` to a column as an Arrow UDF, one size-bounded batch at a time."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @_with_memory_release
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in map(function, split_by_size(batches, max_bytes)):
            yield (
                result.cast(arrow_type)
                if isinstance(result, pa.Array)
                else pa.array(result, arrow_type)
            )

    return F.arrow_udf(process_batches, data_type)(column)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = MEGABYTE,
) -> DataFrame:
    """Map each record batch to the output columns returned by ``function``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @_with_memory_release
    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_size(batches, max_bytes):
            yield pa.record_batch(list(function(batch)), schema=arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)


def row_values(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values."""
    for batch in split_by_size(batches, MEGABYTE):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def expand_rows(
    rows: DataFrame,
    function: Callable[..., Iterable[tuple]],
    schema: str,
    read: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple]] = row_values,
) -> DataFrame:
    """Flat-map ``function`` over the values of each row, streaming the tuples it yields as output rows.

    Pass a custom ``read`` over a task's batches to build the function's arguments from several rows at a time.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*results)], schema=arrow_schema
        )

    @_with_memory_release
    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for values in read(batches):
            for result in function(*values):
                results.append(result)
                buffered_bytes += _ROW_OVERHEAD + sum(
                    len(value) for value in result if type(value) is bytes
                )
                if buffered_bytes > _OUTPUT_BYTES:
                    yield to_batch(results)
                    results, buffered_bytes = [], 0
        if results:
            yield to_batch(results)

    return rows.mapInArrow(process_batches, spark_schema)
