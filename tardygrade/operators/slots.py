"""Feature vectors stored as scalar columns, with one *slot* per numeric or categorical feature.

Slots are much cheaper than MLlib vectors to shuffle, store and convert to Arrow. A feature matrix
lists its slots in the ``features`` column metadata, so replacing that column invalidates them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tardygrade import schema as S


class FeatureSlot(NamedTuple):
    """A column holding a numeric value, or a category index into a one-hot vector of ``width``.

    An index equal to ``width`` is encoded as all zeros.
    """

    name: str
    is_text: bool
    width: int


def get_feature_slots(features_df: DataFrame) -> list[FeatureSlot]:
    """Return the input slots of ``features`` in order, or an empty list if any column is missing."""
    slot_metadata = json.loads(
        features_df.schema[S.FEATURES].metadata.get("slots", "[]")
    )
    slots = [FeatureSlot(*slot) for slot in slot_metadata]
    return slots if set(slot_names(slots)) <= set(features_df.columns) else []


def slot_names(slots: Sequence[FeatureSlot]) -> list[str]:
    """Return the column names of ``slots``."""
    return [slot.name for slot in slots]


def assemble_features(
    df: DataFrame, slots: Sequence[FeatureSlot], name_slots: bool
) -> DataFrame:
    """Add the ``features`` vector column. Catalyst prunes it from queries that do not read it."""
    text_slots = [slot for slot in slots if slot.is_text]
    index_cols, vector_cols = (
        [f"{slot.name}_{suffix}" for slot in text_slots]
        for suffix in ("nominal", "vector")
    )
    if text_slots:
        # OneHotEncoder drops the last category, encoding it as all zeros.
        attrs = [
            {"ml_attr": {"type": "nominal", "num_vals": slot.width + 1}}
            for slot in text_slots
        ]
        nominal_cols = [
            col(s.name).alias(name, metadata=attr)
            for s, name, attr in zip(text_slots, index_cols, attrs)
        ]
        df = df.select("*", *nominal_cols)
        df = (
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols)
            .fit(df)
            .transform(df)
        )
    input_cols = [
        f"{slot.name}_vector" if slot.is_text else slot.name for slot in slots
    ]
    features_df = VectorAssembler(inputCols=input_cols, outputCol=S.FEATURES).transform(
        df
    )
    # VectorAssembler adds per-feature metadata to the schema, which is serialized with every row
    # sent to Python. Keep only the vector size, which is all MLlib needs.
    metadata = {"ml_attr": {"num_attrs": sum(slot.width for slot in slots)}}
    if name_slots:
        metadata |= {"slots": json.dumps(slots)}
    return features_df.withMetadata(S.FEATURES, metadata).drop(
        *index_cols, *vector_cols
    )
