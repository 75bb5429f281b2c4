"""A Bloom filter built from native Spark functions, to keep non-matching rows out of a shuffle.

The operators often join the whole corpus against the keys of a small subset. That key set grows
with the corpus and soon becomes too large to broadcast. A blocked Bloom filter (Putze et al., 2007)
represents it as a bounded-size table of 64-bit words, in which each key sets a few bits of one
word. The filter is only an optimisation: an exact join still runs on the rows that pass it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

BLOOM_FILTER_WORDS_SETTING = "spark.tardygrade.sieveWords"
DEFAULT_BLOOM_FILTER_WORDS = 4_000_000

_BITS_PER_KEY = 4
# These load factors give false positive rates of about 1 in 200 and 1 in 6, respectively.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 16


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with ``lookup_df`` on ``key``.

    ``lookup_df`` is read twice, so it should be materialized. Null keys never match. If the keys
    exceed the capacity of the largest allowed filter, every row is treated as a possible match.
    """
    max_words = int(
        df.sparkSession.conf.get(
            BLOOM_FILTER_WORDS_SETTING, str(DEFAULT_BLOOM_FILTER_WORDS)
        )
    )
    n_keys = max(1, lookup_df.agg(approx_count_distinct(key)).first()[0])
    if n_keys > max_words * _MOST_KEYS_PER_WORD:
        return df, df.limit(0)

    n_words = min(math.ceil(n_keys / _KEYS_PER_WORD), max_words)
    key_hash = xxhash64(col(key).try_cast(lookup_df.schema[key].dataType)).alias("hash")
    slot = shiftrightunsigned("hash", 6 * _BITS_PER_KEY) % n_words
    mask = reduce(lambda a, b: a.bitwiseOR(b), map(_bit_mask, range(_BITS_PER_KEY)))
    bloom_filter = (
        lookup_df.select(key_hash)
        .groupBy(slot.alias("slot"))
        .agg(bit_or(mask).alias("word"))
    )

    wrapped = df.select(struct("*").alias("row"), key_hash)
    probed = wrapped.join(broadcast(bloom_filter), slot == col("slot"), "left")
    all_bits_set = isnotnull("word") & (bitwise_not("word").bitwiseAND(mask) == 0)
    may_match = all_bits_set & col("row")[key].isNotNull()
    return probed.filter(may_match).select("row.*"), probed.filter(~may_match).select(
        "row.*"
    )


def filter_possible_matches(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``lookup_df``, plus false positives, without shuffling them."""
    return split_by_bloom_filter(df, lookup_df, key)[0]


def bloom_anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` is not in ``lookup_df``. Most are never shuffled."""
    candidates, non_matches = split_by_bloom_filter(df, lookup_df, key)
    # Use a shuffle hash join to avoid sorting the wide rows.
    keys = lookup_df.select(col(key).alias("key")).hint("shuffle_hash")
    wrapped = candidates.select(struct("*").alias("row"))
    false_positives = wrapped.join(keys, col("row")[key] == col("key"), "anti")
    return non_matches.union(false_positives.select("row.*"))


def _bit_mask(number: int) -> Column:
    bit_index = shiftright("hash", 6 * number).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
