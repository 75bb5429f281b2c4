"""Two-sided salting for left joins whose keys are heavily duplicated on the right.

The AQE skew join splits left partitions by *input* size. It cannot detect a key whose few rows on
each side fan out into many, and it cannot split the right side of a left join at all. Such hot
keys are detected up front. Their left rows are hashed into *salts* and their right rows into
*parts*, and each row is replicated across the other dimension, forming a grid of tasks. This
affects only the execution plan, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from tardygrade.functions.literals import literal

JOINED_ROWS_SETTING = "spark.tardygrade.joinedRowsPerTask"
DEFAULT_JOINED_ROWS = 1_000_000

# Counts for selected join keys, each identified by its hash (fast filter) and JSON (exact match).
Counts = Mapping[tuple[int, str], int]

# Up to this many matches, a key's output size is close enough to its input for the AQE skew join.
_FEW_MATCHES = 4
_MOST_REPEATED_KEYS = 4096
# A hash table cannot spill, so each partition's row count and stored size must be small.
_MAX_HASHED_ROWS = 500_000
_MAX_HASHED_BYTES = 8 << 20


@dataclass(frozen=True)
class FanOut:
    """Match counts for a join's hot keys, with their salt and part counts where greater than 1.

    ``hashed`` indicates a shuffle hash join: the right side is too large to broadcast, but each
    of its shuffle partitions fits in a hash table.
    """

    keys: Sequence[str]
    matches: Counts = field(default_factory=dict)
    salts: Counts = field(default_factory=dict)
    parts: Counts = field(default_factory=dict)
    hashed: bool = False

    @classmethod
    def measure(
        cls,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        after: FanOut | None = None,
    ) -> FanOut:
        """Plan salting from join key counts alone.

        Salting is skipped if ``left`` is a stream or Spark will broadcast ``right``. It is also
        skipped if the key types differ between the sides, as equal values would hash differently.

        Args:
            after: The fan-out of an earlier join that will multiply the rows of ``left``.
        """
        same_types = left.select(*keys).dtypes == right.select(*keys).dtypes
        if left.isStreaming or not same_types or _will_be_broadcast(right):
            return cls(keys)
        key_id = struct(xxhash64(*keys), _as_json(keys))
        hot_keys = right.groupBy(*keys).count().filter(col("count") > _FEW_MATCHES)
        ranked = hot_keys.select(key_id, "count").orderBy(desc("count"))
        matches = dict(ranked.take(_MOST_REPEATED_KEYS))
        use_hash_join = _fits_hash_tables(right, sum(matches.values()))
        if not matches:
            return cls(keys, hashed=use_hash_join)

        row_count = F.sum(after.of_key(after.matches) if after else lit(1)).alias(
            "count"
        )
        left_counts_df = (
            left.filter(_matches_key_hash(keys, matches)).groupBy(*keys).agg(row_count)
        )
        left_counts = dict(left_counts_df.select(key_id, "count").collect())
        conf = left.sparkSession.conf
        rows_per_task = int(conf.get(JOINED_ROWS_SETTING, str(DEFAULT_JOINED_ROWS)))
        max_tasks = 4 * int(conf.get("spark.sql.shuffle.partitions"))

        salts, parts = {}, {}
        for key, n_right in matches.items():
            n_left = left_counts.get(key, 1)
            n_tasks = min(math.ceil(n_left * n_right / rows_per_task), max_tasks)
            # Sizing the grid in proportion to the two sides minimizes row replication.
            balanced_parts = math.isqrt(n_tasks * n_right // n_left)
            parts[key] = min(
                max(balanced_parts, math.ceil(n_right / rows_per_task)), n_tasks
            )
            salts[key] = min(math.ceil(n_tasks / parts[key]), n_left)
        return cls(
            keys,
            matches,
            _filter_repeated_keys(salts),
            _filter_repeated_keys(parts),
            use_hash_join,
        )

    def of_key(self, counts: Counts) -> Column:
        """Look up the count for a row's join key, defaulting to 1."""
        by_json = {key_json: count for (_, key_json), count in counts.items()}
        key_count = try_element_at(
            literal(by_json, "map<string,bigint>"), _as_json(self.keys)
        )
        return coalesce(when(_matches_key_hash(self.keys, counts), key_count), lit(1))

    def one_of(self, counts: Counts, ids: Sequence[str]) -> Column:
        """Assign a row to one salt or part by hashing its ID columns."""
        return pmod(xxhash64(*ids), self.of_key(counts))

    def all_of(self, counts: Counts) -> Column:
        """Return a generator column that replicates a row across all salts or parts of its key."""
        return explode(sequence(lit(0), self.of_key(counts) - 1))


def _as_json(keys: Sequence[str]) -> Column:
    return to_json(struct(*keys))


def _matches_key_hash(keys: Sequence[str], counts: Counts) -> Column:
    return xxhash64(*keys).isin([key_hash for key_hash, _ in counts])


def _filter_repeated_keys(counts: Counts) -> Counts:
    return {key: count for key, count in counts.items() if count > 1}


def _will_be_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def _fits_hash_tables(df: DataFrame, n_hot_rows: int) -> bool:
    """Check whether a partition fits in a hash table even if it receives every hot-key row."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = df.count()
    fraction = 1 / n_partitions + n_hot_rows / max(n_rows, 1)
    return (
        fraction * n_rows <= _MAX_HASHED_ROWS
        and _estimate_size_bytes(df) <= _MAX_HASHED_BYTES / fraction
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
