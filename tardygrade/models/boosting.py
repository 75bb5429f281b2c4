"""Gradient-boosted trees on MLlib, with early stopping on the exact validation AUC.

A *matrix* here is a DataFrame with a label column and a ``features`` vector column.
"""

from __future__ import annotations

import math
import operator
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    desc,
    element_at,
    exp,
    lit,
    posexplode_outer,
    struct,
    transform,
    unwrap_udt,
)

from tardygrade import schema as S
from tardygrade.errors import InputError
from tardygrade.functions.literals import literal
from tardygrade.models.bins import Bins, fit_bins
from tardygrade.models.histograms import boost
from tardygrade.models.leaves import Preorder, count_by_leaves
from tardygrade.operators.charges import id_columns
from tardygrade.operators.encoding import FeatureSpace
from tardygrade.operators.metrics import SCORE, roc_auc, score_counts
from tardygrade.operators.slots import assemble_features, slot_names, get_feature_slots
from tardygrade.operators.splits import SEED, with_folds
from tardygrade.runtime import (
    cached,
    checkpoint,
    get_shared_folder,
    create_small_dataframe,
    stage,
)

TOP_FEATURES = 30
PARTITIONS_SETTING = "spark.tardygrade.trainingPartitions"
UNPACKED_ROWS_SETTING = "spark.tardygrade.maxUnpackedRows"
DEFAULT_UNPACKED_ROWS = 500_000

_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 2_000_000
_GROWTH = 4
# Up to this many trees, most rows share their combination of leaf indices with other rows.
_FEW_TREES = 32
_TALLIES = ("defaults", "on_time")
_OUTPUTS = {
    "predictionCol": "_prediction",
    "rawPredictionCol": "_margins",
    "probabilityCol": "_probabilities",
    "leafCol": "_leaves",
}
_SPLIT = re.compile(r"If \(feature (\d+) ")
_LEAF = re.compile(r"Predict: (\S+)")
_NODE = re.compile(r"If \(feature (\d+) \S+ (\S+)\)|Predict: ")
_TREE = re.compile(r"Tree \d+ \(weight [^)]+\):")


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. A depth of 5 allows up to 32 leaves per tree."""

    rounds: int = 2000
    learning_rate: float = 0.05
    max_depth: int = 5
    max_bins: int = 255
    min_leaf_rows: int = 20
    feature_share: float = 1.0
    row_share: float = 1.0
    seed: int = SEED


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble that predicts with its first ``rounds`` trees."""

    ensemble: GBTClassificationModel
    rounds: int

    @classmethod
    def fit(
        cls,
        matrix: DataFrame,
        settings: BoostingSettings,
        n_rows: int | None = None,
        bins: Bins | None = None,
    ) -> BoostedTrees:
        """Fit all boosting rounds, checkpointing intermediate predictions in the shared folder.

        MLlib caches several objects per row and, once they spill, deserializes them on every pass.
        Above ``UNPACKED_ROWS_SETTING`` rows, the same trees are trained on packed blocks instead.
        Passing ``n_rows`` or ``bins`` (from ``fit_packing_bins``) saves one scan each.
        """
        spark = matrix.sparkSession
        get_shared_folder(spark)
        classifier = GBTClassifier(
            featuresCol=S.FEATURES,
            labelCol=S.LABEL,
            maxIter=settings.rounds,
            stepSize=settings.learning_rate,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=str(float(settings.feature_share)),
            subsamplingRate=settings.row_share,
            seed=settings.seed,
        )
        for param_name, col_name in _OUTPUTS.items():
            classifier.set(classifier.getParam(param_name), col_name)
        n_rows = matrix.count() if n_rows is None else n_rows
        bins = bins or fit_packing_bins(matrix, n_rows, settings)
        if bins is None:
            return cls(classifier.fit(matrix), settings.rounds)
        # Copying the classifier triggers MLlib's parameter validation.
        classifier_params = classifier.copy().extractParamMap()
        ensemble = boost(matrix, n_rows, bins, settings)
        model_params = {
            ensemble.getParam(param.name): value
            for param, value in classifier_params.items()
        }
        return cls(ensemble.copy(model_params), settings.rounds)

    def score(self, matrix: DataFrame) -> DataFrame:
        """Add the probability of default to each row."""
        if self.rounds == self.ensemble.getNumTrees:
            probability = unwrap_udt(_OUTPUTS["probabilityCol"])["values"][1]
        else:
            probability = _margin_to_probability(
                _array_sum(self._tree_outputs(self._leaves()), lit(0.0))
            )
        scored_df = self.ensemble.transform(matrix).withColumn(
            S.PROBABILITY, probability
        )
        return scored_df.drop(*_OUTPUTS.values())

    def staged_auc(
        self, matrix: DataFrame, block: int = 64, first: int = 1
    ) -> Iterator[float | None]:
        """Yield the exact AUC after each round from ``first``, or ``None`` if a class is missing.

        Each tree is evaluated once per row. AUCs are then computed lazily, ``block`` rounds at a
        time. This bounds the size of the shuffle, which holds one score per row and round.
        """
        starts = range(first, self.rounds + 1, block)
        blocks_df = self._output_blocks(matrix, starts)
        if len(starts) > 1:
            blocks_df = stage(blocks_df, "tree-outputs")
        for start in starts:
            margins = _running_totals(
                col(f"block_{start}"), col(f"before_{start}"), operator.add
            )
            scores_df = blocks_df.select(
                *_TALLIES, posexplode_outer(margins).alias("step", "margin")
            )
            scores_df = scores_df.filter("step > 0").withColumn(
                SCORE, _margin_to_probability(col("margin"))
            )
            with cached(score_counts(scores_df, "step")) as counts_df:
                auc_by_step = dict(
                    roc_auc(counts_df, "step").select("step", "auc").collect()
                )
            yield from map(
                auc_by_step.get, range(1, min(block, self.rounds - start + 1) + 1)
            )

    def staged_log_loss(self, matrix: DataFrame) -> list[float]:
        """Return the mean log loss after each round. MLlib reports twice the standard log loss."""
        return [loss / 2 for loss in self.ensemble.evaluateEachIteration(matrix)][
            : self.rounds
        ]

    def split_counts(self) -> Counter[int]:
        """Count the tree nodes that split on each feature index."""
        return Counter(
            int(index) for tree in self._printed for index in _SPLIT.findall(tree)
        )

    @cached_property
    def _printed(self) -> list[str]:
        """Each tree's debug string, in preorder. PySpark has no other public API for tree nodes."""
        debug_string = self.ensemble.toDebugString
        tree_strings = _TREE.split(debug_string)[1:]
        n_nodes = len(_SPLIT.findall(debug_string)) + len(_LEAF.findall(debug_string))
        if (len(tree_strings), n_nodes) != (
            self.ensemble.getNumTrees,
            self.ensemble.totalNumNodes,
        ):
            raise RuntimeError(
                "This version of MLlib prints its trees in an unknown way"
            )
        return tree_strings[: self.rounds]

    def _output_blocks(self, matrix: DataFrame, starts: range) -> DataFrame:
        """Build two columns per block of rounds: its tree outputs and its starting margin."""
        output_slices = [F.slice("outputs", start, starts.step) for start in starts]
        base_margin = _array_sum(F.slice("outputs", 1, starts.start - 1), lit(0.0))
        start_margins = _running_totals(
            array(*output_slices),
            base_margin,
            lambda margin, outputs: _array_sum(outputs, margin),
        )
        return (
            self._leaf_tallies(matrix)
            .select(*_TALLIES, self._tree_outputs(col("leaves")).alias("outputs"))
            .withColumn("before", start_margins)
            .select(
                *_TALLIES,
                *(
                    outputs.alias(f"block_{start}")
                    for start, outputs in zip(starts, output_slices)
                ),
                *(
                    col("before")[i].alias(f"before_{start}")
                    for i, start in enumerate(starts)
                ),
            )
        )

    def _leaf_tallies(self, matrix: DataFrame) -> DataFrame:
        """Return the predicted leaf indices (``leaves``) with their row counts per class."""
        if self.rounds <= _FEW_TREES and get_feature_slots(matrix):
            counts_df = count_by_leaves(
                matrix, [_parse_preorder(tree) for tree in self._printed]
            )
        else:
            label = col(S.LABEL)
            # Cast to int: Spark normalizes array<double> grouping keys element-wise, without codegen.
            leaf_indices = self._leaves().cast("array<int>")
            leaves_df = self.ensemble.transform(matrix).select(
                leaf_indices, label, 1 - label
            )
            counts_df = leaves_df.toDF("leaves", *_TALLIES)
        if self.rounds > _FEW_TREES:
            return counts_df
        return counts_df.groupBy("leaves").agg(
            *(F.sum(name).alias(name) for name in _TALLIES)
        )

    def _leaves(self) -> Column:
        """Return a transformed row's leaf index in each tree."""
        return F.slice(unwrap_udt(_OUTPUTS["leafCol"])["values"], 1, self.rounds)

    def _tree_outputs(self, leaf_indices: Column) -> Column:
        """Return each tree's contribution to the margin, given a row's ``leaf_indices``."""
        weighted_predictions = [
            [weight * float(value) for value in _LEAF.findall(tree)]
            for tree, weight in zip(self._printed, self.ensemble.treeWeights)
        ]
        leaf_values = literal(weighted_predictions, "array<array<double>>")
        return transform(
            leaf_indices, lambda leaf, tree: leaf_values[tree][leaf.cast("int")]
        )


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The ensemble truncated to its best round, and each round's validation AUC until stopping."""

    trees: BoostedTrees
    aucs: list[float | None]

    @property
    def best_auc(self) -> float | None:
        """The validation AUC at the best round."""
        return self.aucs[self.trees.rounds - 1]


def repartition_for_boosting(
    matrix: DataFrame, folds: int | None = None, seed: int = SEED
) -> DataFrame:
    """Repartition a matrix evenly and checkpoint it for iterative training.

    Each pass waits for its slowest task, so partitions are balanced to avoid skew. MLlib samples
    each partition to fit its bins, so rows are partitioned and sorted by id, and the partition
    count depends only on the row count unless ``PARTITIONS_SETTING`` overrides it. A given seed
    therefore produces the same trees on any cluster, regardless of the input layout.

    A matrix that has slots and is large enough to be packed is checkpointed as slot columns.
    Feature vectors are then assembled only for the rows that are scored.

    Args:
        folds: If set, adds the ``fold`` column from ``with_folds``, based only on ids and label.

    Raises:
        InputError: If there are no rows.
    """
    id_cols = id_columns(matrix)
    passthrough_cols = [
        name for name in (S.COHORT, S.LABEL, S.FOLD) if name in matrix.columns
    ]
    n_rows = matrix.count()
    if n_rows == 0:
        raise InputError("There are no past charges to train on")
    n_partitions = _resolve_partition_count(matrix, n_rows)

    def repartition_by_ids(df: DataFrame) -> DataFrame:
        return df.withColumn("_ids", struct(*id_cols)).repartition(n_partitions, "_ids")

    slots = get_feature_slots(matrix) if _should_pack(matrix, n_rows) else []
    training_df = matrix.select(
        *id_cols, *passthrough_cols, *(slot_names(slots) or [S.FEATURES])
    )
    if folds:
        folds_df = repartition_by_ids(
            with_folds(matrix.select(*id_cols, S.LABEL), folds, seed)
        )
        training_df = repartition_by_ids(training_df).join(
            folds_df.select("_ids", S.FOLD).hint("shuffle_hash"), "_ids"
        )
    else:
        training_df = training_df.repartition(n_partitions, struct(*id_cols))
    checkpointed_df = checkpoint(
        training_df.drop("_ids").sortWithinPartitions(*id_cols)
    )
    return (
        assemble_features(checkpointed_df, slots, name_slots=True)
        if slots
        else checkpointed_df
    )


def fit_packing_bins(
    matrix: DataFrame, n_rows: int, settings: BoostingSettings
) -> Bins | None:
    """Compute bins for any fit with this seed and ``max_bins``; ``None`` if too few rows to pack."""
    if not _should_pack(matrix, n_rows):
        return None
    return fit_bins(matrix, n_rows, settings.max_bins, settings.seed)


def fit_in_place(
    matrix: DataFrame, settings: BoostingSettings, n_rows: int
) -> BoostedTrees:
    """Fit as if on ``repartition_for_boosting(matrix)``, without shuffling a large matrix's features.

    A packed fit reads its rows once and only aggregates them. Row order affects only the binning
    sample, so just the ids are repartitioned. Row subsampling still requires the full repartition.
    """
    if settings.row_share < 1 or not _should_pack(matrix, n_rows):
        return BoostedTrees.fit(repartition_for_boosting(matrix), settings, n_rows)
    id_cols = id_columns(matrix)
    n_partitions = _resolve_partition_count(matrix, n_rows)
    ordered_ids_df = (
        matrix.select(id_cols)
        .repartition(n_partitions, struct(*id_cols))
        .sortWithinPartitions(*id_cols)
    )
    bins = fit_bins(matrix, n_rows, settings.max_bins, settings.seed, ordered_ids_df)
    return BoostedTrees.fit(matrix, settings, n_rows, bins)


def fit_early_stopping(
    train: DataFrame,
    valid: DataFrame,
    settings: BoostingSettings,
    patience: int,
    n_train: int | None = None,
) -> EarlyStoppingResult:
    """Train until the AUC has not improved for ``patience`` rounds, up to ``settings.rounds``.

    MLlib has no warm start, so increasingly long ensembles are fitted until early stopping triggers.
    Each is four times as long as the last; the discarded ones add at most a third to the cost.
    A longer ensemble begins with the trees of a shorter one, so no round is evaluated twice.
    """
    if patience < 1:
        raise ValueError(f"Patience must be at least 1, not {patience}")
    round_schedule = [settings.rounds]
    while round_schedule[0] // _GROWTH > patience:
        round_schedule.insert(0, round_schedule[0] // _GROWTH)
    n_train = train.count() if n_train is None else n_train
    aucs: list[float | None] = []
    for n_rounds in round_schedule:
        model = BoostedTrees.fit(train, replace(settings, rounds=n_rounds), n_train)
        aucs = take_until_early_stop(
            chain(aucs, model.staged_auc(valid, first=len(aucs) + 1)), patience
        )
        if len(aucs) - best_round(aucs) >= patience:
            break
    return EarlyStoppingResult(replace(model, rounds=best_round(aucs)), aucs)


def take_until_early_stop(
    aucs: Iterable[float | None], patience: int
) -> list[float | None]:
    """Consume AUCs until ``patience`` consecutive values fail to improve on the best."""
    history = []
    for auc in aucs:
        history.append(auc)
        if len(history) - best_round(history) >= patience:
            break
    return history


def best_round(aucs: Sequence[float | None]) -> int:
    """Return the earliest round (1-based) with the highest AUC."""
    return 1 + max(range(len(aucs)), key=lambda i: aucs[i] or 0.0)


def top_features(
    model: BoostedTrees, feature_space: FeatureSpace, limit: int = TOP_FEATURES
) -> DataFrame:
    """Rank the top features by split count, breaking ties by name. Unused features are excluded."""
    counts = model.split_counts()
    split_counts_df = create_small_dataframe(
        feature_space.features.sparkSession,
        [{"feature_index": index, "n_splits": n} for index, n in counts.items()],
        "feature_index int, n_splits bigint",
    )
    importance_df = feature_space.features.join(
        split_counts_df, "feature_index"
    ).select("feature_name", "n_splits")
    top_rows = (
        importance_df.orderBy(desc("n_splits"), "feature_name").limit(limit).collect()
    )
    return create_small_dataframe(
        feature_space.features.sparkSession,
        [
            {"importance_rank": rank, **row.asDict(), "total_splits": counts.total()}
            for rank, row in enumerate(top_rows, 1)
        ],
        "importance_rank int, feature_name string, n_splits bigint, total_splits bigint",
    )


def _should_pack(matrix: DataFrame, n_rows: int) -> bool:
    conf = matrix.sparkSession.conf
    return n_rows > int(conf.get(UNPACKED_ROWS_SETTING, str(DEFAULT_UNPACKED_ROWS)))


def _parse_preorder(tree_string: str) -> Preorder:
    nodes = _NODE.findall(tree_string)
    return [
        (int(feature), float(threshold)) if feature else None
        for feature, threshold in nodes
    ]


def _resolve_partition_count(matrix: DataFrame, n_rows: int) -> int:
    return int(
        matrix.sparkSession.conf.get(
            PARTITIONS_SETTING, str(_default_partition_count(n_rows))
        )
    )


def _default_partition_count(n_rows: int) -> int:
    """Scale both partition count and size with the row count, within the rows-per-task bounds."""
    target_partitions = min(math.sqrt(n_rows) / 64, n_rows / _MIN_ROWS_PER_TASK)
    return math.ceil(max(target_partitions, n_rows / _MAX_ROWS_PER_TASK))


def _running_totals(
    values: Column, start: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``start`` followed by the running total after each of ``values``."""
    return aggregate(
        values,
        array(start).cast("array<double>"),
        lambda acc, x: array_append(acc, merge(element_at(acc, -1), x)),
    )


def _array_sum(values: Column, start: Column) -> Column:
    return aggregate(values, start, lambda acc, x: acc + x)


def _margin_to_probability(margin: Column) -> Column:
    """Convert an MLlib margin, which is half the log odds, to a probability."""
    return 1 / (1 + exp(-2 * margin))
