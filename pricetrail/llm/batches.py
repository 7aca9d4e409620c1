"""Apply Python functions to a text column in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for the arrays built from one slice to fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Fixed per-row overhead, so that slices of empty strings are also bounded.
_ROW_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 2.5 MB unless the session already sets a limit. This does not affect results.

    A task holds several off-heap copies of a batch. At Spark's 64 MB default, they use more memory than the computation.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2560k")


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is below ``limit``."""
    bucket_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*offsets, len(sizes)]))


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes for :func:`text_slices`, treating null as an empty string."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[str]]:
    """Decode a UTF-8 array into size-bounded lists of strings. Invalid byte sequences become replacement characters."""
    for row_slice in bounded_slices(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit
    ):
        yield [text.decode(errors="replace") for text in texts[row_slice].to_pylist()]


def map_texts(
    text: Column, function: Callable[[list[str]], Sequence], result_type: str
) -> Column:
    """Apply a batch function that returns one ``result_type`` value per text. Nulls are passed as empty strings."""
    limit_arrow_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(function(chunk), arrow_type) for chunk in text_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(encode_utf8(text))


def map_rows(function: Callable, result_type: str, *columns: str) -> Column:
    """Apply a function to rows of nested values, converting each Arrow batch to Python one row at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [
                function(*(value.as_py() for value in row))
                for row in zip(*arrays, strict=True)
            ],
            arrow_type,
        )

    return arrow_udf(process_batch, spark_type)(*columns)
