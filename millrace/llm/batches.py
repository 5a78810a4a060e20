"""Apply Python functions to a column in size-bounded chunks, regardless of the text lengths in an Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_CHUNK_BYTES = 4 << 20


def pieces(
    values: pa.Array | pa.RecordBatch, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield all rows in order, in chunks of at most `max_bytes`. An oversized row gets its own chunk."""
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from pieces(values[:mid], max_bytes)
        yield from pieces(values[mid:], max_bytes)
    elif len(values):
        yield values


def map_chunks(
    column: Column, func: Callable[[pa.Array], pa.Array | list], result_type: str
) -> Column:
    """Apply a vectorized function to each chunk in an Arrow UDF. It must return one result per input value."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(func, pieces(batch)):
                yield (
                    result.cast(arrow_type)
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )

    return arrow_udf(apply_in_chunks, spark_type)(column)


def map_values(column: Column, func: Callable, result_type: str) -> Column:
    """Apply a scalar Python function to each value of a column."""
    return map_chunks(
        column,
        lambda values: [func(value) for value in values.to_pylist()],
        result_type,
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of a null-free string array, with its n + 1 boundary offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
