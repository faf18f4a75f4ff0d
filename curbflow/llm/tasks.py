"""Helpers for running NumPy code in Spark tasks, processing text in chunks to bound memory usage."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from curbflow.llm.arrays import RaggedArray, run_start_mask
from curbflow.llm.frames import sanitize_text, with_derived_columns

TEXT_CHUNK_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
# Takes an array of texts and returns one sequence of values per output column.
TextFunction = Callable[[pa.Array], Sequence]


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. Unlike a plain broadcast, it also serializes the object's class."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts. A chunk exceeds ``chunk_bytes`` by at most one text."""
    starts = np.flatnonzero(
        run_start_mask(RaggedArray.of_bytes(texts).offsets[:-1] // chunk_bytes)
    )
    return (texts[start:end] for start, end in pairwise([*starts.tolist(), len(texts)]))


def map_texts(
    func: TextFunction, schema: str, text_col: str, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Column:
    """Apply ``func`` to ``text_col`` and return a struct column. Nulls are passed as empty strings."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        _use_shared_allocator()
        results = [pa.array([], pa.struct(fields))]
        for chunk in iter_text_chunks(texts, chunk_bytes):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(func(chunk), fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(results)

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and evaluate it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text_col)
    )


def annotate(
    docs: DataFrame,
    func: TextFunction,
    schema: str,
    text_col: str,
    chunk_bytes: int = TEXT_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns computed by ``func``, replacing any with the same names. Does not shuffle."""
    names = StructType.fromDDL(schema).names
    result = map_texts(func, schema, text_col, chunk_bytes)
    return with_derived_columns(
        docs, result, lambda fields: {name: fields[name] for name in names}
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""

    def process_partition(batches: Batches) -> Batches:
        _use_shared_allocator()
        return func(batches)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that every group fits in memory."""

    def process_group(group: pa.Table) -> pa.Table:
        _use_shared_allocator()
        return func(group)

    return df.groupBy(key).applyInArrow(process_group, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless it is already configured.

    Spark's default suits narrow rows. Document batches reach tens of megabytes, buffered in both the JVM and Python.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, TEXT_CHUNK_BYTES)


def _use_shared_allocator() -> None:
    """Make Arrow share the system allocator with NumPy.

    Workers are long-lived, and separate allocators would each retain their peak memory.
    """
    pa.set_memory_pool(pa.system_memory_pool())
