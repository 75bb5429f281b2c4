"""Corpus operator helpers for running Python in Spark tasks and staging intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tardygrade.runtime import stage

Rows = Iterator[tuple]

BROADCAST_ROWS_SETTING = "spark.tardygrade.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = 128
_OUTPUT_BYTES = 4 << 20


def python_column(
    func: Callable[..., Any], result_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to the input columns row by row, using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns):
        chunks = [
            pa.array([func(*row) for row in rows], arrow_type)
            for rows in _iter_row_batches(columns)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, result_type)(*inputs)


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, holding only small batches as Python objects."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches):
        input_rows = (
            row
            for batch in batches
            for rows in _iter_row_batches(batch.columns)
            for row in rows
        )
        buffer, buffer_bytes = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_bytes += sum(map(_estimate_bytes, row))
            if buffer_bytes >= _OUTPUT_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[Rows], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group through ``func``, sorted by ``order_by`` and without its key columns.

    The caller must bound the group size. Unlike ``applyInArrow``, many small groups share a batch.
    """
    n_keys = len(keys)

    def apply(partition: Rows) -> Rows:
        for _, group_rows in groupby(partition, lambda row: row[:n_keys]):
            yield from func(row[n_keys:] for row in group_rows)

    reordered = df.select(*keys, *(name for name in df.columns if name not in keys))
    grouped = reordered.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_rows(grouped, apply, schema)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` in the shared directory and immediately clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows are within the broadcast threshold."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow ``df`` if its known upper bound ``max_rows`` is within the threshold."""
    return broadcast(df) if can_broadcast(df.sparkSession, max_rows) else df


def one_of(n_salts: Column | str, *keys: Column | str) -> Column:
    """Return a single-element array with the salt in ``[0, n_salts)`` that ``keys`` hash to."""
    return array(pmod(xxhash64(*keys), n_salts))


def all_of(n_salts: str) -> Column:
    """Return an array of all salts in ``[0, n_salts)``. The column's value must be at least 1."""
    return sequence(lit(0).cast("bigint"), col(n_salts) - 1)


def _iter_row_batches(columns: Sequence[pa.Array]) -> Iterator[Rows]:
    for start in range(0, len(columns[0]), _BATCH_ROWS):
        yield zip(*(column.slice(start, _BATCH_ROWS).to_pylist() for column in columns))


def _estimate_bytes(value: Any) -> int:
    if isinstance(value, (bytes, str)):
        return 32 + len(value)
    return 32 + 16 * len(value) if isinstance(value, (list, np.ndarray)) else 32
