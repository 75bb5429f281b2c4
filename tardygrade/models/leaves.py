"""Predict leaf indices directly from slot columns, without assembling feature vectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from tardygrade import schema as S
from tardygrade.models.bins import combine_batches
from tardygrade.operators.slots import FeatureSlot, slot_names, get_feature_slots

# A tree's nodes in preorder: the feature and threshold of a split, or ``None`` for a leaf.
Preorder = Sequence[tuple[int, float] | None]


def count_by_leaves(matrix: DataFrame, trees: Sequence[Preorder]) -> DataFrame:
    """Count ``defaults`` and ``on_time`` rows by leaf indices (``leaves``) within each block."""
    slots = get_feature_slots(matrix)
    leaf_cols = [f"leaf_{i}" for i in range(len(trees))]
    sources = [(slot, offset) for slot in slots for offset in range(slot.width)]

    def count_partition(batches):
        for table in combine_batches(batches):
            get_values, labels = (
                cache(partial(_feature_values, table, sources)),
                table["label"].to_numpy(),
            )
            leaf_indices = {
                name: _predict_leaves(tree, get_values, len(table))
                for name, tree in zip(leaf_cols, trees)
            }
            leaf_table = pa.table(
                leaf_indices | {"defaults": labels, "on_time": 1 - labels}
            )
            groups = leaf_table.group_by(leaf_cols, use_threads=False)
            counts = groups.aggregate([("defaults", "sum"), ("on_time", "sum")])
            output_table = counts.select([*leaf_cols, "defaults_sum", "on_time_sum"])
            yield from output_table.rename_columns(leaf_table.column_names).to_batches()

    output_schema = ", ".join(
        [*(f"{name} int" for name in leaf_cols), "defaults bigint", "on_time bigint"]
    )
    input_df = matrix.select(
        col(S.LABEL).cast("int").alias("label"), *slot_names(slots)
    )
    counts_df = input_df.mapInArrow(count_partition, output_schema)
    return counts_df.select(array(*leaf_cols).alias("leaves"), "defaults", "on_time")


def _feature_values(
    table: pa.Table, sources: Sequence[tuple[FeatureSlot, int]], feature: int
) -> np.ndarray:
    slot, offset = sources[feature]
    values = table[slot.name].to_numpy()
    return values == offset if slot.is_text else values


def _predict_leaves(
    tree: Preorder, get_values: Callable[[int], np.ndarray], n_rows: int
) -> np.ndarray:
    """Return each row's leaf index, numbered left to right as in MLlib."""
    leaf_indices = np.zeros(n_rows, np.min_scalar_type(len(tree)))
    mask_stack = [np.ones(n_rows, bool)]
    unassigned_mask = np.ones(n_rows, bool)
    for split in tree:
        row_mask = mask_stack.pop()
        if split:
            feature, threshold = split
            left_mask = row_mask & (get_values(feature) <= threshold)
            mask_stack += [row_mask ^ left_mask, left_mask]
        else:
            unassigned_mask ^= row_mask
            leaf_indices += unassigned_mask.view(np.uint8)
    return leaf_indices.astype(np.int32)
