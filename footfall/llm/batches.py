"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.columns import sanitise_text

# A kernel's peak memory can reach 100 times the size of its input slice.
SLICE_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_CHUNK = 256
_BYTES_PER_VALUE = 32


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to about SLICE_BYTES, unless the session already sets a limit.

    Python workers retain the memory of their largest batch, which is 64 MB of text by default.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split non-null texts into contiguous slices of about SLICE_BYTES, keeping each text intact."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply `kernel` to slices of a text column as an Arrow UDF, treating null text as empty."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in slice_texts(texts)]
        )

    configure_arrow_batch_size()
    # Mark the UDF nondeterministic so the optimizer does not rerun it for every column reference.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()(
        sanitise_text(text)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so no group spans batches; groups must fit in memory."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        elif buffer and buffer[0][key][0].as_py() != keys[0]:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` as dicts, for inherently sequential processing."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema)

    configure_arrow_batch_size()
    return df.mapInArrow(map_partition, schema)


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch[start : start + _ROWS_PER_CHUNK].to_pylist()


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += _BYTES_PER_VALUE * len(row)
        estimated_bytes += sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )
        if estimated_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
