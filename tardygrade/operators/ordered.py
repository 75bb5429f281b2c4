"""Ordered window operations that stay exact and parallel under data skew.

A regular window processes each group in a single task. This module uses a bounded sample of the
sort keys to detect oversized groups and range-partition them into contiguous slices. The window
then runs per group and slice, with a single shuffle. State crosses slice boundaries in two ways:

* running totals are offset by the totals of the group's preceding slices, computed with one
  map-side aggregation over the split groups;
* the last few rows before a boundary are replicated to the next slice as lookback (lead-in) rows,
  so that lags and trailing frames can read them, and are dropped afterwards.

Sampling affects only the slice boundaries, never the results. A row's slice depends only on its
keys, so task retries assign it to the same slice. The input is scanned more than once and must be
deterministic.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    get,
    isnull,
    lit,
    posexplode,
    shiftleft,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tardygrade.functions.literals import literal
from tardygrade.functions.numeric import column, total
from tardygrade.runtime import cached

MIN_SLICE_SETTING = "spark.tardygrade.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 16_384

SLICE = "_slice"

_LOOKBACK_ROW = "_lead_in"
_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 16_384


def with_bucket(
    df: DataFrame, output_col: str, value: Column, bounds: Sequence[Any]
) -> DataFrame:
    """Add a bucket index ``output_col``: the number of ascending ``bounds`` that are <= ``value``.

    The binary search is unrolled into one projection per step, which keeps it in generated code.
    Unlike MLlib's ``Bucketizer``, this supports any orderable type, including structs.
    """
    # Match the type of the bounds exactly to avoid casting the value on every comparison.
    bounds_type = ArrayType(df.select(value).schema[0].dataType).toNullable()
    df = df.withColumns(
        {"_sought": value.cast(bounds_type.elementType), output_col: lit(0)}
    )
    search_key = col("_sought")
    bucket = col(output_col)
    for power in reversed(range(max(1, len(bounds).bit_length()))):
        midpoints = literal(bounds[2**power - 1 :: 2 ** (power + 1)], bounds_type)
        in_upper_half = when(get(midpoints, bucket) <= search_key, 1).otherwise(0)
        df = df.withColumn(output_col, shiftleft(bucket, 1) + in_upper_half)
    return df.drop("_sought")


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split a table's oversized groups, for an ascending, nulls-last order.

    Slice ``n`` (1-based) belongs to group ``owners[n - 1]``. Its own rows start at sort key
    ``starts[n - 1]`` and its lookback rows at ``lead_ins[n - 1]``. No boundary falls inside an
    unsplit group, so all rows of such a group get the same slice number.
    """

    group: str | None
    key: Column
    window: WindowSpec
    owners: list[Any]
    lead_ins: list[dict]
    starts: list[dict]

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        group_col: str | None,
        order_by: Sequence[Column | str],
        lookback: int = 0,
    ) -> SliceBoundaries:
        """Choose slice boundaries, with an overlap of at least ``lookback`` rows before each."""
        group_cols = [group_col] if group_col else []
        key_fields = {"group": column(name) for name in group_cols}
        for i, expr in enumerate(map(column, order_by)):
            key_fields |= {f"null{i}": isnull(expr), f"value{i}": expr}
        key = struct(*[expr.alias(name) for name, expr in key_fields.items()])

        min_rows = int(
            df.sparkSession.conf.get(MIN_SLICE_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        stride = max(lookback, min(_SAMPLES_PER_SLICE, min_rows))
        sampled_keys = _sample_sort_keys(df, key, min(1.0, stride / min_rows), stride)

        owners, lead_ins, starts = [], [], []
        for group_value, group_keys in groupby(
            sampled_keys, lambda sort_key: sort_key.get("group")
        ):
            keys = list(group_keys)
            if split_indices := range(stride, len(keys) - stride + 1, stride):
                # A key with no ordering fields sorts before every row of the group.
                group_start = {"group": group_value}
                owners += [group_value] * (1 + len(split_indices))
                starts += [group_start, *(keys[index] for index in split_indices)]
                # Sampled keys come from real rows, so going back n keys covers at least n rows.
                lead_ins += [
                    group_start,
                    *(keys[index - lookback] for index in split_indices),
                ]
        if not (group_col or owners):
            # Treat a small table as one slice so it gets the same query plan as a large one.
            owners, lead_ins, starts = [None], [{}], [{}]

        window = Window.partitionBy(*group_cols, SLICE).orderBy(
            *map(asc_nulls_last, order_by)
        )
        return cls(group_col, key, window, owners, lead_ins, starts)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column that ``window`` partitions by."""
        return with_bucket(df, SLICE, self.key, self.starts)

    def assign_with_lead_ins(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but also add a flagged copy of each lookback row to the next slice."""
        # With lookback and start keys interleaved, the odd buckets hold the lookback rows.
        bounds = [bound for pair in zip(self.lead_ins, self.starts) for bound in pair]
        slice_ids = F.expr(
            "sequence(shiftright(_bucket, 1), shiftright(_bucket + 1, 1))"
        )
        bucketed_df = with_bucket(df, "_bucket", self.key, bounds)
        return bucketed_df.select(
            "*", posexplode(slice_ids).alias(_LOOKBACK_ROW, SLICE)
        ).drop("_bucket")

    def totals_before(
        self, df: DataFrame, counts: Mapping[str, Column]
    ) -> dict[str, Column]:
        """Return each integer column's sum over the preceding slices of a row's group."""
        if len(self.owners) < 2 or not counts:
            return {name: lit(0) for name in counts}
        is_split = self._is_split()
        by_slice = self.assign(df.filter(is_split)).groupBy(SLICE)
        # Safe to collect: one row per slice, and at most 2 * _MAX_SLICES slices.
        slice_totals = dict(by_slice.agg(array(*map(total, counts.values()))).collect())

        zeros = [0] * len(counts)
        offsets = [zeros]
        for _, group_slices in groupby(enumerate(self.owners, 1), lambda pair: pair[1]):
            running_totals = zeros
            for slice_id, _ in group_slices:
                offsets.append(running_totals)
                running_totals = [
                    a + b
                    for a, b in zip(running_totals, slice_totals.get(slice_id, zeros))
                ]

        offset = get(
            literal(offsets, "array<array<bigint>>"), when(is_split, col(SLICE))
        )
        return {name: coalesce(offset[i], lit(0)) for i, name in enumerate(counts)}

    def _is_split(self) -> Column:
        """Return a predicate matching the rows of split groups.

        It references only the group column, so Catalyst can push it below joins and into scans.
        """
        if not self.group:
            return lit(True)
        in_split_group = column(self.group).isin(sorted(set(self.owners) - {None}))
        return (
            in_split_group | isnull(self.group)
            if None in self.owners
            else in_split_group
        )


def with_running_aggregates(
    df: DataFrame,
    group_col: str | None,
    order_by: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    recent: Mapping[str, Callable[[WindowSpec], Column]] | None = None,
    lookback: int = 0,
) -> DataFrame:
    """Add window aggregates over the preceding rows of each row's group.

    Args:
        group_col: Integer or string column to partition by; ``None`` for a global ordering.
        order_by: Ascending sort keys, nulls last. They should be unique within a group.
        totals: Maps output column names to integer columns to sum over all preceding rows.
        recent: Maps output column names to functions that build a window expression.
        lookback: Maximum number of preceding rows read by any expression in ``recent``.
    """
    totals, recent = totals or {}, recent or {}
    slices = SliceBoundaries.plan(df, group_col, order_by, lookback)
    offsets = slices.totals_before(df, totals)
    preceding_window = slices.window.rowsBetween(Window.unboundedPreceding, -1)
    if lookback:
        sliced_df = slices.assign_with_lead_ins(df)
        is_original = col(_LOOKBACK_ROW) == 0
    else:
        sliced_df = slices.assign(df)
        is_original = lit(True)

    new_columns = {
        name: build_expr(slices.window) for name, build_expr in recent.items()
    }
    for name, value in totals.items():
        slice_sum = F.sum(when(is_original, value)).over(preceding_window)
        new_columns[name] = coalesce(slice_sum, lit(0)) + offsets[name]
    return (
        sliced_df.withColumns(new_columns)
        .filter(is_original)
        .drop(SLICE, _LOOKBACK_ROW)
    )


def with_row_number(
    df: DataFrame,
    group_col: str | None,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add ``output_col``, a consecutive bigint row number per group, ordered by ``order_by``."""
    slices = SliceBoundaries.plan(df, group_col, order_by)
    offset = slices.totals_before(df, {output_col: lit(1)})[output_col].cast("bigint")
    row_number = offset + F.row_number().over(slices.window) + (start - 1)
    return slices.assign(df).withColumn(output_col, row_number).drop(SLICE)


def _sample_sort_keys(
    df: DataFrame, key: Column, fraction: float, stride: int
) -> list[dict]:
    """Sample distinct sort keys, ``stride`` per slice, in a single pass over ``df``.

    The sample size is bounded by the session's parallelism, regardless of table size.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_size = stride * min(_SLICES_PER_PARTITION * n_partitions, _MAX_SLICES)
    with cached(df.sample(fraction, seed=1).select(key.alias("key"))) as sample_df:
        sample_size = sample_df.count()
        if sample_size < 2 * stride:
            return []
        subsample_df = (
            sample_df.sample(min(1.0, target_size / sample_size), seed=2)
            .orderBy("key")
            .limit(2 * target_size)
        )
        keys = [
            json.loads(key_json)
            for (key_json,) in subsample_df.select(to_json("key")).collect()
        ]
    return [key for key, _ in groupby(keys)]
