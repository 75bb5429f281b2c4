"""Bin a feature matrix and pack it into blocks, using about one byte per nonzero value."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    equal_null,
    lit,
    sequence,
    unwrap_udt,
)

from tardygrade import schema as S
from tardygrade.operators.slots import FeatureSlot, slot_names, get_feature_slots

_MIN_SAMPLE_ROWS = 10_000
_BLOCK_BYTES = 8 << 20
_SMALL_THRESHOLD_COUNT = 4


class Block(NamedTuple):
    """A batch of binned rows from a feature matrix.

    ``codes[lanes[f]]`` holds the bin indices of feature ``f``, minus the lane's ``offsets`` entry.
    A lane is a bundle of mutually exclusive features, such as the one-hot indicators of a text
    column; code 0 means that all of them are zero. ``draws`` holds a row-sampling bitmask for each
    round that subsamples rows.
    """

    codes: np.ndarray
    lanes: np.ndarray
    offsets: np.ndarray
    signs: np.ndarray
    draws: np.ndarray
    margins: np.ndarray


class Bins(NamedTuple):
    """Candidate split thresholds per feature. Bin indices are global and start at 1.

    ``starts`` holds each feature's first bin index, followed by the index one past the last bin.
    ``zeros`` holds each feature's bin index for the value 0.
    """

    thresholds: list[np.ndarray]
    starts: np.ndarray
    zeros: np.ndarray


def fit_bins(
    matrix: DataFrame,
    n_rows: int,
    max_bins: int,
    seed: int,
    ordered_ids_df: DataFrame | None = None,
) -> Bins:
    """Reproduce MLlib's bins for this seed: quantiles of a sample of ``max_bins**2`` rows.

    Args:
        ordered_ids_df: The ids of all rows. The matrix is sampled as if it had the partitioning
            and row order of this DataFrame.
    """
    slots = get_feature_slots(matrix)
    feature_cols = slot_names(slots) or [S.FEATURES]
    max_bins = min(max_bins, n_rows)
    fraction = min(1.0, max(max_bins**2, _MIN_SAMPLE_ROWS) / n_rows)
    if ordered_ids_df is None:
        sample_df = _sample_rows(matrix.select(feature_cols), fraction, seed)
    else:
        sample_df = _lookup_sampled_rows(
            _sample_rows(ordered_ids_df, fraction, seed),
            matrix.select(*ordered_ids_df.columns, *feature_cols),
        )
    nonzeros = _nonzeros_by_feature(
        sample_df.select(*_feature_columns(slots)).toArrow(), slots
    )
    thresholds = [
        _compute_thresholds(values, fraction * n_rows, max_bins)
        for _, values in nonzeros
    ]
    starts = np.cumsum([1, *(len(edges) + 1 for edges in thresholds)])
    return Bins(
        thresholds,
        starts,
        starts[:-1] + [edges.searchsorted(0.0) for edges in thresholds],
    )


def pack(
    matrix: DataFrame,
    bins: Bins,
    sample_masks: Sequence[Column] = (),
    tasks: int | None = None,
) -> RDD[Block]:
    """Pack ``matrix`` into blocks with zero margins and the evaluated boolean ``sample_masks``.

    Partitions are coalesced to at most ``tasks`` after the masks are evaluated and before rows
    reach Python, so each task invokes its workers once and only its last block can be partial.
    """
    slots = get_feature_slots(matrix)

    def pack_partition(batches):
        for table in combine_batches(batches):
            yield pa.record_batch(
                {"block": [pickle.dumps(tuple(_block(table, slots, bins)))]}
            )

    masks_col = array(*sample_masks).cast("array<boolean>").alias("draws")
    input_df = matrix.select(
        col(S.LABEL).alias("label"), *_feature_columns(slots), masks_col
    )
    packed_df = (input_df.coalesce(tasks) if tasks else input_df).mapInArrow(
        pack_partition, "block binary"
    )
    return packed_df.rdd.map(lambda row: Block(*pickle.loads(row.block)))


def bin_indices(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's exact bin index: the number of ascending ``thresholds`` below it.

    A lookup table keyed on leading bits places most values within one threshold of their bin, so
    only a few need a binary search.
    """
    if len(thresholds) <= _SMALL_THRESHOLD_COUNT:
        return thresholds.searchsorted(values)
    # Adding 0.0 normalizes negative zero, whose bit pattern would sort below positive zero.
    run_lengths = np.diff(_leading_bits(thresholds + 0.0), prepend=-1, append=0xFFFF)
    indices = np.repeat(np.arange(len(run_lengths)), run_lengths).take(
        _leading_bits(values)
    )
    upper_bounds = np.append(thresholds, np.inf)
    indices += upper_bounds.take(indices) < values
    unresolved = np.flatnonzero(upper_bounds.take(indices) < values)
    indices[unresolved] = thresholds.searchsorted(values[unresolved])
    return indices


def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Concatenate Arrow batches into block-sized tables."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib. ``DataFrame.sample`` would select different rows."""
    spark = df.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _lookup_sampled_rows(sampled_ids_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return one row of ``df`` per id in a small sample. Ids may be duplicated or null."""
    id_cols = sampled_ids_df.columns
    id_counts_df = (
        sampled_ids_df.groupBy(id_cols)
        .count()
        .toDF(*(f"_{name}" for name in id_cols), "_draws")
    )
    join_conditions = [equal_null(col(name), col(f"_{name}")) for name in id_cols]
    row_number = F.row_number().over(Window.partitionBy(id_cols).orderBy(id_cols))
    matched_df = df.join(broadcast(id_counts_df), join_conditions).withColumn(
        "_number", row_number
    )
    return matched_df.filter("_number <= _draws")


def _leading_bits(values: np.ndarray) -> np.ndarray:
    """Map each value to a 16-bit key that is monotonically non-decreasing in the value."""
    with np.errstate(over="ignore"):
        bits = values.astype(np.float32).view(np.int32) >> 16
    return (bits ^ ((bits >> 15) & 0x7FFF)) + 0x8000


def _block(table: pa.Table, slots: Sequence[FeatureSlot], bins: Bins) -> Block:
    n_rows = len(table)
    code_dtype = np.min_scalar_type(np.diff(bins.starts).max())
    codes, lanes, offsets = [], [], []
    for feature, (row_indices, values) in enumerate(_nonzeros_by_feature(table, slots)):
        first_bin = bins.starts[feature]
        last_bin = bins.starts[feature + 1] - 1
        if (
            not codes
            or last_bin - offsets[-1] > np.iinfo(code_dtype).max
            or codes[-1][row_indices].any()
        ):
            codes.append(np.zeros(n_rows, code_dtype))
            offsets.append(first_bin - 1)
        codes[-1][row_indices] = (
            first_bin - offsets[-1] + bin_indices(bins.thresholds[feature], values)
        )
        lanes.append(len(codes) - 1)
    labels = table["label"].to_numpy()
    if not np.isin(labels, (0, 1)).all():
        raise ValueError("Labels must be 0 or 1")
    sample_masks = _flatten_lists(table["draws"])
    packed_masks = np.packbits(
        sample_masks.reshape(n_rows, len(sample_masks) // n_rows).T, axis=1
    )
    signs = (2 * labels - 1).astype(np.int8)
    return Block(
        np.array(codes),
        np.array(lanes),
        np.array(offsets),
        signs,
        packed_masks,
        np.zeros(n_rows),
    )


def _feature_columns(slots: Sequence[FeatureSlot]) -> list[Column]:
    """Select the slots or, if there are none, a sparse or dense vector's size, indices and values."""
    if slots:
        # Use a single array, because Spark recomputes the size of every Arrow column for each row.
        return [array(*slot_names(slots)).alias("slots")]
    vector = unwrap_udt(S.FEATURES)
    size = coalesce(vector["size"], F.size(vector["values"]))
    indices = coalesce(vector["indices"], sequence(lit(0), size - 1))
    return [
        size.alias("size"),
        indices.alias("indices"),
        vector["values"].alias("values"),
    ]


def _nonzeros_by_feature(
    table: pa.Table, slots: Sequence[FeatureSlot]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and values of each feature's nonzero entries."""
    if not slots:
        yield from _nonzeros_from_vectors(table)
        return
    values_by_slot = _flatten_lists(table["slots"]).reshape(len(table), len(slots)).T
    for (_, is_text, width), values in zip(
        slots, map(np.ascontiguousarray, values_by_slot)
    ):
        if is_text:
            categories = values.astype(np.min_scalar_type(width))
            yield from (
                (row_indices, np.ones(len(row_indices)))
                for row_indices in _indices_by_value(categories, width)
            )
        else:
            row_indices = np.flatnonzero(_require_finite(values) != 0)
            yield row_indices, values.take(row_indices)


def _nonzeros_from_vectors(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    n_features = table["size"][0].as_py()
    values = _require_finite(_flatten_lists(table["values"]))
    lengths = np.concatenate(
        [chunk.value_lengths() for chunk in table["values"].chunks]
    )
    row_indices = np.repeat(np.arange(len(table), dtype=np.int32), lengths)
    feature_indices = _flatten_lists(table["indices"]).astype(
        np.min_scalar_type(n_features)
    )
    feature_indices[values == 0] = n_features
    for positions in _indices_by_value(feature_indices, n_features):
        yield row_indices[positions], values[positions]


def _indices_by_value(values: np.ndarray, limit: int) -> list[np.ndarray]:
    """Return the indices at which each integer in ``range(limit)`` occurs in ``values``."""
    end_offsets = np.bincount(values, minlength=limit).cumsum()
    return np.split(values.argsort(kind="stable"), end_offsets)[:limit]


def _require_finite(values: np.ndarray) -> np.ndarray:
    if not np.isfinite(values).all():
        raise ValueError("Features must be finite")
    return values


def _compute_thresholds(values: np.ndarray, n_rows: float, max_bins: int) -> np.ndarray:
    """Return equal-frequency bin thresholds (midpoints) for ``values`` zero-padded to ``n_rows``."""
    distinct, counts = np.unique(values, return_counts=True)
    if (n_zeros := n_rows - len(values)) > 1e-6:
        index = distinct.searchsorted(0.0)
        distinct = np.insert(distinct, index, 0.0)
        counts = np.insert(counts.astype(float), index, n_zeros)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    target_count = stride = n_rows / max_bins
    cumulative_counts = counts.cumsum().tolist()
    split_indices = []
    for index, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            split_indices.append(index)
            target_count += stride
    return midpoints[split_indices]


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([chunk.flatten() for chunk in lists.chunks])
