"""Tests for staging tables, using synthetic data."""

from urllib.parse import urlsplit

import pyarrow.parquet as pq

from tardygrade.runtime import stage


def test_only_low_cardinality_columns_stay_dictionary_encoded(spark):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id % 7 AS few", "sqrt(id div 4) AS many"
    )
    staged_df = stage(df, "amounts")
    (path,) = staged_df.inputFiles()
    row_group = pq.read_metadata(urlsplit(path).path).row_group(0)
    assert ["PLAIN" in row_group.column(n).encodings for n in range(2)] == [False, True]
    assert staged_df.toArrow().to_pydict() == df.toArrow().to_pydict()
