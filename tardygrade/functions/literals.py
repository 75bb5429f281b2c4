"""Literal columns for nested types."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType


def literal(value: Any, data_type: DataType | str) -> Column:
    """Build a single literal from lists and dicts, which Catalyst constant-folds once per plan."""
    return from_json(lit(json.dumps(value)), data_type)
