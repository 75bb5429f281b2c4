"""Histogram-based boosting on packed blocks, for matrices too large for MLlib's per-row caching.

Each tree level takes one Spark aggregation of residuals by node and bin, whose size is independent
of the row count. Binning, sampling, loss and split criterion match ``GBTClassifier``, so the trees
are identical, except where floating-point rounding breaks ties between splits.
"""

from __future__ import annotations

import math
import operator
import threading
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from functools import partial
from itertools import accumulate
from typing import TYPE_CHECKING

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rand

from tardygrade.models.bins import Bins, Block, pack
from tardygrade.models.trees import ROOT, Split, Tree, to_mllib_model, variance

if TYPE_CHECKING:
    from tardygrade.models.boosting import BoostingSettings

_MAX_ROWS_PER_TASK = 2_000_000
_MAX_SHARED_WAVES = 2
_ROUNDS_PER_CHECKPOINT = 16
# Variances, gains and relative gain differences below these tolerances are rounding error.
_NO_VARIANCE = 1e-12
_NO_GAIN = 1e-18
_NO_LEAD = 1e-11

_large_fit_lock = threading.Lock()


def boost(
    matrix: DataFrame, n_rows: int, bins: Bins, settings: BoostingSettings
) -> GBTClassificationModel:
    """Fit all rounds on the ``n_rows`` rows of ``matrix``, using ``bins`` as candidate splits.

    A fit that needs several waves of tasks saturates the cluster. Such fits run one at a time, so
    that they do not evict each other's cached blocks.
    """
    n_cores = matrix.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / n_cores / _MAX_ROWS_PER_TASK)
    with _large_fit_lock if n_waves > _MAX_SHARED_WAVES else nullcontext():
        return _boost(matrix, bins, settings, n_cores * n_waves)


def _boost(
    matrix: DataFrame, bins: Bins, settings: BoostingSettings, tasks: int
) -> GBTClassificationModel:
    spark = matrix.sparkSession
    subsampled_rounds = range(settings.rounds if settings.row_share < 1 else 0)
    sample_masks = [
        rand(settings.seed + round_index + 1) < settings.row_share
        for round_index in subsampled_rounds
    ]
    previous_blocks = blocks = pack(matrix, bins, sample_masks, tasks)
    trees = []
    last_checkpoint = None
    root_counts = None
    try:
        for round_index in range(settings.rounds):
            if trees:
                previous_blocks, blocks = blocks, blocks.map(
                    partial(_update_margins, bins, trees[-1])
                )
            # Blocks are already bytes; a serialized cache would decompress them on every pass.
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if (round_index + 1) % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            feature_subsets = _sample_feature_subsets(
                spark, len(bins.thresholds), settings, round_index
            )
            tree, root_counts = _grow_tree(
                blocks,
                bins,
                settings,
                round_index,
                feature_subsets,
                None if sample_masks else root_counts,
            )
            trees.append(tree)
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
            if blocks.isCheckpointed():
                _drop_checkpoint(last_checkpoint)
                last_checkpoint = blocks
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    _drop_checkpoint(last_checkpoint)
    return to_mllib_model(spark, trees, len(bins.thresholds))


def _grow_tree(
    blocks: RDD[Block],
    bins: Bins,
    settings: BoostingSettings,
    number: int,
    choices: Iterator[Sequence[int]],
    root_counts: np.ndarray | None,
) -> tuple[Tree, np.ndarray]:
    """Grow the tree for round ``number`` level by level, using histogram subtraction.

    Only the smaller of two siblings is aggregated; the other is derived from their parent.
    Also returns the root's row count per bin, which later trees trained on the same rows can reuse
    as ``root_counts``.
    """
    tree = Tree(settings.learning_rate if number else 1.0, {}, {})
    reduce_depth = 1 + int(math.log(blocks.getNumPartitions(), 64))
    level_nodes, nodes_to_aggregate, parent_histograms = [ROOT], [ROOT], {}
    while level_nodes:
        reuse_counts = level_nodes == [ROOT] and root_counts is not None
        aggregate_partition = partial(
            _build_histograms,
            bins,
            tree,
            number,
            nodes_to_aggregate,
            with_counts=not reuse_counts,
        )
        partition_histograms = blocks.mapPartitions(aggregate_partition)
        histograms = dict(
            zip(
                nodes_to_aggregate,
                partition_histograms.treeReduce(operator.add, reduce_depth),
            )
        )
        histograms |= {
            n ^ 1: parent_histograms[n // 2] - histograms[n]
            for n in nodes_to_aggregate
            if n != ROOT
        }
        if reuse_counts:
            histograms[ROOT][0] = root_counts
        elif level_nodes == [ROOT]:
            root_counts = histograms[ROOT][0]
        children, nodes_to_aggregate = [], []
        for node in level_nodes:
            totals = tree.totals.setdefault(node, histograms[node][:, 0].copy())
            if settings.max_depth == 0 or variance(totals) < _NO_VARIANCE:
                continue
            if best_split := _find_best_split(
                histograms[node], bins, next(choices), settings.min_leaf_rows
            ):
                tree.splits[node], left_totals = best_split
                tree.totals.update(
                    {2 * node: left_totals, 2 * node + 1: totals - left_totals}
                )
                if node.bit_length() < settings.max_depth:
                    children += [2 * node, 2 * node + 1]
                    nodes_to_aggregate.append(
                        min(children[-2:], key=lambda child: tree.totals[child][0])
                    )
        level_nodes, parent_histograms = children[::-1], histograms
    return tree, root_counts


def _build_histograms(
    bins: Bins,
    tree: Tree,
    number: int,
    nodes: Sequence[int],
    blocks: Iterator[Block],
    with_counts: bool = True,
) -> Iterator[np.ndarray]:
    """Aggregate the count, sum and sum of squares of the residuals per node and bin.

    Bin 0 always holds the node's three totals, even when ``with_counts`` disables per-bin counts.
    """
    histograms = np.zeros((len(nodes), 3, bins.starts[-1]))
    for block in blocks:
        sample_mask = np.ones(len(block.signs), bool)
        if len(block.draws):
            sample_mask = np.unpackbits(
                block.draws[number], count=len(sample_mask)
            ).view(bool)
        leaf_masks = _leaves(bins, tree, block, sample_mask)
        rows_by_node = {
            node: np.flatnonzero(row_mask)
            for node, row_mask in leaf_masks
            if node in nodes
        }
        node_sizes = [len(rows_by_node[node]) for node in nodes]
        row_indices = np.concatenate([rows_by_node[node] for node in nodes])
        residuals = signs = block.signs.take(row_indices).astype(float)
        if number:
            with np.errstate(over="ignore"):
                residuals = (
                    4
                    * signs
                    / (1 + np.exp(2 * signs * block.margins.take(row_indices)))
                )
        squared_residuals = residuals**2
        for histogram, size, end in zip(histograms, node_sizes, accumulate(node_sizes)):
            node_slice = slice(end - size, end)
            histogram[:, 0] += (
                size,
                residuals[node_slice].sum(),
                squared_residuals[node_slice].sum(),
            )

        # Each node has its own key range, so one call aggregates a lane for all nodes in the level.
        lane_widths = np.diff(block.offsets, append=bins.starts[-1] - 1).tolist()
        span = max(lane_widths) + 1
        key_offsets = np.repeat(np.arange(len(nodes)) * span, node_sizes)
        for lane, first_bin, width in zip(
            block.codes, (block.offsets + 1).tolist(), lane_widths
        ):
            keys = (
                lane if len(sample_mask) in node_sizes else lane.take(row_indices)
            ).astype(np.intp)
            if len(nodes) > 1:
                keys += key_offsets
            lane_histograms = histograms[:, :, first_bin : first_bin + width]
            aggregate_lane = partial(_sum_by_bin, keys, len(nodes), span, width)
            lane_histograms[:, 1] += aggregate_lane(residuals)
            if with_counts:
                lane_histograms[:, 0] += aggregate_lane(None)
            if number:
                lane_histograms[:, 2] += aggregate_lane(squared_residuals)
    if not number:
        # First-round residuals are -1 or 1, so their sum of squares equals their count.
        histograms[:, 2] = histograms[:, 0]
    yield histograms


def _sum_by_bin(
    keys: np.ndarray, n_nodes: int, span: int, width: int, weights: np.ndarray | None
) -> np.ndarray:
    """Sum ``weights`` by node and bin code (1 to ``width``), with ``span`` keys per node."""
    return np.bincount(keys, weights, n_nodes * span).reshape(n_nodes, span)[
        :, 1 : width + 1
    ]


def _find_best_split(
    histogram: np.ndarray, bins: Bins, features: Sequence[int], min_leaf_rows: int
) -> tuple[Split, np.ndarray] | None:
    """Return the first split with the largest variance reduction, and its left child's totals."""
    totals = histogram[:, 0]
    best_split = None
    gain_threshold = _NO_GAIN
    for feature in features:
        first_bin = bins.starts[feature]
        feature_histogram = histogram[:, first_bin : bins.starts[feature + 1]].copy()
        feature_histogram[
            :, bins.zeros[feature] - first_bin
        ] += totals - feature_histogram.sum(axis=1)
        left_totals = np.where(feature_histogram[0] > 0, feature_histogram, 0.0).cumsum(
            axis=1
        )
        candidates = np.flatnonzero(
            np.minimum(left_totals[0], totals[0] - left_totals[0]) >= min_leaf_rows
        )
        left_count, left_sum = left_totals[:2, candidates]
        mean_diff = left_sum / left_count - (totals[1] - left_sum) / (
            totals[0] - left_count
        )
        gains = left_count * (totals[0] - left_count) * (mean_diff / totals[0]) ** 2
        if (gain := gains.max(initial=0.0)) > gain_threshold:
            split_index = candidates[np.argmax(gains >= gain * (1 - _NO_LEAD))]
            split = Split(
                feature,
                int(first_bin + split_index),
                bins.thresholds[feature][split_index],
                gain,
            )
            best_split = (split, left_totals[:, split_index].copy())
            gain_threshold = gain * (1 + _NO_LEAD)
    return best_split


def _leaves(
    bins: Bins, tree: Tree, block: Block, row_mask: np.ndarray, node: int = ROOT
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf under ``node`` with the subset of ``row_mask`` routed to it.

    Comparing a whole lane of bytes is much cheaper than gathering a node's rows from it.
    """
    if node not in tree.splits:
        yield node, row_mask
        return
    feature, last_left_bin, _, _ = tree.splits[node]
    # Codes outside the feature's bins represent 0, so the child without 0 is a contiguous range.
    if bins.zeros[feature] <= last_left_bin:
        child = 2 * node + 1
        first_bin = last_left_bin + 1
        last_bin = bins.starts[feature + 1] - 1
    else:
        child = 2 * node
        first_bin = bins.starts[feature]
        last_bin = last_left_bin
    codes = block.codes[block.lanes[feature]]
    offset = block.offsets[block.lanes[feature]]
    child_mask = (
        row_mask
        & (codes >= int(first_bin - offset))
        & (codes <= int(last_bin - offset))
    )
    yield from _leaves(bins, tree, block, child_mask, child)
    yield from _leaves(bins, tree, block, row_mask ^ child_mask, child ^ 1)


def _update_margins(bins: Bins, tree: Tree, block: Block) -> Block:
    leaf_indices = np.zeros(len(block.margins), np.min_scalar_type(len(tree.splits)))
    leaf_values = []
    for leaf, row_mask in _leaves(bins, tree, block, np.ones(len(leaf_indices), bool)):
        leaf_indices += row_mask.view(np.uint8) * leaf_indices.dtype.type(
            len(leaf_values)
        )
        leaf_values.append(tree.weight * tree.prediction(leaf))
    return block._replace(margins=block.margins + np.take(leaf_values, leaf_indices))


def _sample_feature_subsets(
    spark: SparkSession, n_features: int, settings: BoostingSettings, number: int
) -> Iterator[Sequence[int]]:
    """Yield each node's candidate features, matching MLlib's reservoir sampling for the seed."""
    subset_size = math.ceil(settings.feature_share * n_features)
    while subset_size == n_features:
        yield range(n_features)
    seed_rng = spark._jvm.java.util.Random(settings.seed + number)
    rng_class = spark._jvm.org.apache.spark.util.random.XORShiftRandom
    array_to_string = spark._jvm.java.util.Arrays.toString
    while True:
        random_values_str = array_to_string(
            rng_class(seed_rng.nextLong()).doubles(n_features - subset_size).toArray()
        )
        reservoir = list(range(subset_size))
        for feature, random_value in enumerate(
            map(float, random_values_str[1:-1].split(",")), subset_size
        ):
            if (index := int(random_value * (feature + 1))) < subset_size:
                reservoir[index] = feature
        yield reservoir


def _drop_checkpoint(blocks: RDD[Block] | None) -> None:
    """Delete the files of a checkpoint written by this fit."""
    if blocks is not None:
        path = blocks.context._jvm.org.apache.hadoop.fs.Path(blocks.getCheckpointFile())
        path.getFileSystem(blocks.context._jsc.hadoopConfiguration()).delete(path, True)
