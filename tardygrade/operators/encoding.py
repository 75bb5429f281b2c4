"""Encode feature tables as vectors: one-hot encoding, feature alignment and median imputation.

The feature vocabulary is a DataFrame, not a Python list, so a categorical column can have any
cardinality without losing categories. Low-cardinality columns look up their indicators in an array
literal, and high-cardinality columns join against the vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    unwrap_udt,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from tardygrade import schema as S
from tardygrade.functions.literals import literal
from tardygrade.functions.numeric import to_finite_double, column
from tardygrade.operators.medians import fill_missing, median_values, running_medians
from tardygrade.operators.ordered import with_row_number
from tardygrade.operators.slots import FeatureSlot, assemble_features, slot_names
from tardygrade.runtime import (
    checkpoint,
    run_concurrently,
    create_small_dataframe,
    stage,
)

# The category used to encode missing categorical values.
MISSING_LEVEL = "nan"

_MAX_INLINED_NAMES = 256
_NON_FEATURE_COLUMNS = (S.ORIGIN, *S.JOINED_KEY, S.CUSTOMER, S.COHORT, S.LABEL)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric and boolean feature columns, excluding IDs and the label."""
    return _feature_columns_by_type(df, (NumericType, BooleanType))


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the string columns to one-hot encode, excluding IDs."""
    return _feature_columns_by_type(df, (StringType,))


def indicator_name(name: str) -> Column:
    """Return the one-hot indicator name for a row's value, such as ``praca_K1``."""
    level = coalesce(column(name).cast("string"), lit(MISSING_LEVEL))
    return concat(lit(f"{name}_"), level)


def list_features(df: DataFrame, numbers: Sequence[str] | None = None) -> DataFrame:
    """List a table's features: its numeric columns and one indicator per categorical value.

    Every categorical column gets a missing-value indicator, even if it has no nulls. Pass
    ``numbers`` to name the numeric features without computing them.
    """
    cat_cols = categorical_columns(df)
    numbers = numeric_columns(df) if numbers is None else numbers
    base_rows = [
        {
            "column_name": name,
            "is_indicator": name in cat_cols,
            "feature_name": f"{name}_{MISSING_LEVEL}" if name in cat_cols else name,
        }
        for name in (*numbers, *cat_cols)
    ]
    base_features = create_small_dataframe(
        df.sparkSession,
        base_rows,
        "column_name string, is_indicator boolean, feature_name string",
    )
    if not cat_cols:
        return base_features
    indicators = [
        struct(lit(name), lit(True), indicator_name(name)) for name in cat_cols
    ]
    # Deduplicate category combinations first to avoid building indicator names for every row.
    combinations = df.select(*map(column, cat_cols)).distinct()
    return base_features.union(
        combinations.select(inline(array(*indicators)))
    ).distinct()


class FeatureBlock(NamedTuple):
    """One column's contiguous features. ``names`` is empty for high-cardinality columns."""

    column_name: str
    is_indicator: bool
    first_index: int
    width: int
    names: list[str]


@dataclass(frozen=True)
class FeatureSpace:
    """An indexed feature vocabulary onto which any table can be projected.

    Features are sorted by name in code point order, except that the indicators of one column
    are always contiguous.
    """

    features: DataFrame
    blocks: tuple[FeatureBlock, ...]

    @classmethod
    def of(cls, sides: Mapping[str, DataFrame]) -> FeatureSpace:
        """Merge ``list_features`` outputs; ``in_<side>`` flags which sides have each feature."""
        tagged = [
            features.withColumn("side", lit(side)) for side, features in sides.items()
        ]
        merged = (
            reduce(DataFrame.union, tagged)
            .groupBy("column_name", "is_indicator", "feature_name")
            .agg(*[bool_or(col("side") == side).alias(f"in_{side}") for side in sides])
        )
        prefix = concat("column_name", when(col("is_indicator"), "_").otherwise(""))
        sort_keys = [prefix, "is_indicator", "feature_name"]
        numbered = with_row_number(
            checkpoint(merged), None, sort_keys, "feature_index", start=0
        )
        indexed = numbered.withColumn("feature_index", col("feature_index").cast("int"))
        return cls.from_table(stage(indexed, "features"))

    @classmethod
    def from_table(cls, features: DataFrame) -> FeatureSpace:
        """Rebuild a feature space from its ``features`` table."""
        keys = ["column_name", "is_indicator"]
        column_stats = (
            features.groupBy(keys).agg(F.min("feature_index"), count("*")).collect()
        )
        wide_cols = [
            name for name, _, _, width in column_stats if width > _MAX_INLINED_NAMES
        ]
        inlined = features.filter(
            ~(col("is_indicator") & col("column_name").isin(wide_cols))
        )
        names = defaultdict(list)
        for name, is_indicator, feature in sorted(
            inlined.select(*keys, "feature_name").collect()
        ):
            names[name, is_indicator].append(feature)
        blocks = [FeatureBlock(*row, names[row[:2]]) for row in column_stats]
        return cls(features, tuple(sorted(blocks, key=lambda block: block.first_index)))

    @property
    def size(self) -> int:
        """The number of features."""
        return sum(block.width for block in self.blocks)

    def project(self, df: DataFrame, keep_slots: bool = False) -> DataFrame:
        """Add the ``features`` vector and each categorical column's ``_indicator`` and ``_index``.

        Null numeric values, columns missing from ``df`` and unseen categories are all encoded as
        zeros. The indicator name and index are then null.

        Args:
            keep_slots: Whether to also keep vector slots as columns, which speeds up training.
        """
        slots = {f"_slot{i}": block for i, block in enumerate(self.blocks)}
        cat_slots = {slot: block for slot, block in slots.items() if block.is_indicator}
        input_cols = set(df.columns)
        matrix = df.withColumns(
            {slot: _block_input(block, input_cols) for slot, block in slots.items()}
        )
        for slot, block in cat_slots.items():
            matrix = self._with_level(matrix, slot, block)

        feature_slots = [
            FeatureSlot(
                f"{slot}_level" if slot in cat_slots else slot,
                block.is_indicator,
                block.width,
            )
            for slot, block in slots.items()
        ]
        matrix = assemble_features(matrix, feature_slots, name_slots=keep_slots)

        output_cols = {}
        for slot, block in cat_slots.items():
            level = nullif(col(f"{slot}_level"), lit(block.width))
            output_cols[f"{block.column_name}_indicator"] = when(
                level.isNotNull(), col(slot)
            )
            output_cols[f"{block.column_name}_index"] = level + block.first_index
        temp_cols = [] if keep_slots else slot_names(feature_slots)
        return matrix.withColumns(output_cols).drop(*cat_slots, *temp_cols)

    def number(self, name: str) -> Column:
        """Extract one numeric feature from a projected table's feature vector."""
        indices = {
            b.column_name: b.first_index for b in self.blocks if not b.is_indicator
        }
        return vector_to_array(S.FEATURES)[indices[name]].alias(name)

    def cells(self, matrix: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Explode feature vectors into one row per non-zero entry, with the feature's name."""
        vector = unwrap_udt(S.FEATURES)
        indices = coalesce(vector["indices"], sequence(lit(0), lit(self.size - 1)))
        entries = arrays_zip(indices, vector["values"])
        entry = inline(entries).alias("feature_index", "feature_value")
        return (
            matrix.select(*keys, entry)
            .filter(col("feature_value") != 0)
            .join(self.features, "feature_index")
            .select(*keys, "feature_index", "feature_name", "feature_value")
        )

    def _with_level(self, df: DataFrame, slot: str, block: FeatureBlock) -> DataFrame:
        """Add ``<slot>_level``: the index within ``block`` of the indicator named in ``slot``.

        An unseen indicator gets the out-of-range index ``block.width``, which encodes as all zeros.
        """
        if len(block.names) == block.width:
            position = array_position(literal(block.names, "array<string>"), col(slot))
            # Position 0 (not found) wraps around; an explicit check would search the array twice.
            level = pmod(position.cast("int") - 1, lit(block.width + 1))
        else:
            level = col("_index") - block.first_index
            lookup = self.features.selectExpr(
                "feature_name AS _name", "feature_index AS _index"
            )
            block_lookup = lookup.filter(level.between(0, block.width - 1))
            df = df.join(block_lookup, col(slot) == col("_name"), "left")
        filled_level = coalesce(level, lit(block.width)).alias(f"{slot}_level")
        return df.select("*", filled_level).drop("_name", "_index")


@dataclass(frozen=True)
class Encoding:
    """Medians and categories fitted on training data, used to encode new data consistently."""

    medians: Mapping[str, float | None]
    space: FeatureSpace

    @classmethod
    def learn(cls, train_df: DataFrame) -> Encoding:
        """Fit an encoding on ``train_df``, which is scanned four times and so should be staged."""
        medians, space = run_concurrently(
            train_df.sparkSession,
            [
                partial(median_values, train_df, numeric_columns(train_df)),
                partial(FeatureSpace.of, {S.PAST: list_features(train_df)}),
            ],
        )
        return cls(medians, space)

    @classmethod
    def learn_running(cls, parts: Sequence[DataFrame]) -> list[Encoding]:
        """Fit an encoding on each cumulative prefix of ``parts``, sharing passes over the data."""
        spark = parts[0].sparkSession
        numbers = numeric_columns(parts[0])
        medians, spaces = run_concurrently(
            spark,
            [
                partial(running_medians, parts, numbers),
                partial(_cumulative_feature_spaces, parts),
            ],
        )
        return list(map(cls, medians, spaces))

    def apply(self, df: DataFrame, keep_slots: bool = False) -> DataFrame:
        """Impute and project ``df``. Rows are encoded independently, so ``df`` may be a stream."""
        return self.space.project(fill_missing(df, self.medians), keep_slots)


def _cumulative_feature_spaces(parts: Sequence[DataFrame]) -> list[FeatureSpace]:
    spark = parts[0].sparkSession
    features = run_concurrently(
        spark, [partial(checkpoint, list_features(part)) for part in parts]
    )
    cumulative = accumulate(features, DataFrame.union)
    return run_concurrently(
        spark, [partial(FeatureSpace.of, {S.PAST: df}) for df in cumulative]
    )


def _block_input(block: FeatureBlock, input_cols: set[str]) -> Column:
    """Return the value for a numeric block, or the indicator name for a categorical block."""
    name = block.column_name
    if block.is_indicator:
        return indicator_name(name) if name in input_cols else lit(None).cast("string")
    return (
        coalesce(to_finite_double(name), lit(0.0)) if name in input_cols else lit(0.0)
    )


def _feature_columns_by_type(df: DataFrame, types: tuple[type, ...]) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in _NON_FEATURE_COLUMNS
    ]
