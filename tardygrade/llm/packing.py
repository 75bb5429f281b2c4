"""Pack documents into token sequences using best-fit decreasing, with optimality certificates.

Full-length pieces need no packing. Shorter pieces are sorted by length and partitioned round-robin
so that all partitions have a similar length distribution. Each partition is packed in one task,
and dual feasible functions (Fekete and Schepers, 2001) give a lower bound on its sequence count.
A partition that meets its bound is certified optimal. In the others, pieces from underfilled
sequences are repartitioned and repacked; a new packing is kept only if it uses fewer sequences.

Packing uses only piece lengths. Token ids are shuffled once, in the final join with placements.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tardygrade.llm.tasks import Rows, map_groups, map_rows, materialize
from tardygrade.llm.tokens import ID_TYPE, encode_texts, load_tokenizer
from tardygrade.llm.words import utf8
from tardygrade.operators.ordered import with_row_number

SEQUENCE_TOKENS = 1024
PARTITION_PIECES = 20_000

_STAIRCASES = 12
_TEXT_BATCH_BYTES = 1 << 23
_PLACEMENT_SCHEMA = (
    "partition bigint, key bigint, rank bigint, length bigint, bin bigint, offset bigint, "
    "is_full boolean, gap bigint"
)


@dataclass(frozen=True)
class Packing:
    """A packed corpus.

    Attributes:
        pieces: doc_id, piece (zero-based), start (token offset in the document), length, ids
            (little-endian unsigned 32-bit integers), sequence_id, offset (in the sequence) and
            certified (whether the partition's sequence count is provably optimal).
        certificates: partition, sequences and lower_bound for each partition of shorter pieces.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence: sequence_id, ids and the start offsets of its pieces."""
        sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
        ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
        grouped = self.pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
        return grouped.select(
            "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
    partition_size: int = PARTITION_PIECES,
    max_rounds: int = 3,
) -> Packing:
    """Tokenize ``docs`` (doc_id, text) in full, append ``eos_token_id`` to each, and pack them.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full length. Null text is treated as empty and yields only ``eos_token_id``. Every row
    is packed regardless of its id, and length ties are broken by id. Other columns are ignored.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file on the machine that submits the job.
        partition_size: Target number of pieces per packing partition.
        max_rounds: Maximum repacking rounds. Stops early if a round saves no sequences.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos = np.array([eos_token_id], ID_TYPE)

    def tokenize_and_split(rows: Rows) -> Rows:
        tokenizer = load_tokenizer(tokenizer_json)
        for doc_ids, texts in _batch_documents(rows):
            for doc_id, ids in zip(doc_ids, encode_texts(tokenizer, texts)):
                stops = range(len(ids) % capacity + 1, len(ids) + 2, capacity)
                ids = np.concatenate([ids, eos], dtype=ID_TYPE)
                for piece, (start, stop) in enumerate(pairwise([0, *stops])):
                    yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    cleaned_docs = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    pieces = map_rows(cleaned_docs.select("doc_id", utf8()), tokenize_and_split, schema)
    pieces = materialize(
        pieces.withColumn("key", monotonically_increasing_id()), "pieces"
    )
    short_pieces = pieces.filter(col("length") < capacity)
    placements = _place(
        short_pieces.select("key", "doc_id", "length"),
        capacity,
        partition_size,
        max_rounds,
    )

    columns = ["doc_id", "piece", "start", "length", "ids"]
    packed_pieces = short_pieces.join(placements.drop("length"), "key").select(
        *columns,
        (col("bin") * 2).alias("sequence_id"),
        "offset",
        (col("gap") == 0).alias("certified"),
    )
    full_pieces = pieces.filter(col("length") == capacity).select(
        *columns, col("key") * 2 + 1, lit(0), lit(True)
    )
    num_sequences = count_if(col("offset") == 0)
    certificates = placements.groupBy("partition").agg(
        num_sequences.alias("sequences"),
        (num_sequences - F.max("gap")).alias("lower_bound"),
    )
    return Packing(packed_pieces.union(full_pieces), certificates)


def best_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Pack items by best fit and return each item's bin id (the index of the bin's first item)."""
    bins_by_space = defaultdict(list)
    space_mask = 0  # Bit n is set if some bin has a remaining capacity of exactly n.
    bins = []
    for item, length in enumerate(lengths):
        bin_id, space = item, capacity
        if fit_mask := space_mask >> length:
            space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[space].pop()
            if not bins_by_space[space]:
                space_mask ^= 1 << space
        bins_by_space[space - length].append(bin_id)
        space_mask |= 1 << (space - length)
        bins.append(bin_id)
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return the tightest lower bound on the bin count from a family of dual feasible functions.

    A dual feasible function rescales items so that any set that fit in a bin still fits. Each one
    used here drops items below a threshold, rounds items that leave less free space than the
    threshold up to a full bin, and then applies a staircase function. All arithmetic is integer.
    """
    sizes, counts = np.unique(np.array(lengths, np.int64), return_counts=True)
    thresholds = np.append(sizes[2 * sizes <= capacity], [0, (capacity + 1) // 2])
    low = sizes.searchsorted(thresholds)
    high = sizes.searchsorted(capacity - thresholds, "right")
    num_large = counts.sum() - np.append(0, counts.cumsum())[high]

    bounds = []
    for steps in range(_STAIRCASES + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        scaled = (
            np.where(remainder == 0, sizes * steps, quotient * capacity)
            if steps
            else sizes
        )
        sums = np.append(0, (scaled * counts).cumsum())
        bounds.append(
            num_large - (sums[low] - sums[high]) // (max(steps, 1) * capacity)
        )
    return int(np.max(bounds))


def _batch_documents(rows: Rows) -> Iterator[Iterator[tuple]]:
    """Yield (doc_ids, texts) batches of about ``_TEXT_BATCH_BYTES`` for tokenization."""
    batch, batch_bytes = [], 0
    for doc_id, text in rows:
        batch.append((doc_id, text))
        batch_bytes += 256 + len(text)
        if batch_bytes >= _TEXT_BATCH_BYTES:
            yield zip(*batch)
            batch, batch_bytes = [], 0
    if batch:
        yield zip(*batch)


def _place(
    items: DataFrame, capacity: int, partition_size: int, max_rounds: int
) -> DataFrame:
    def pack(rows: DataFrame, partition: Column) -> DataFrame:
        partitioned = rows.select(
            partition.alias("group"),
            partition.alias("partition"),
            "key",
            "rank",
            "length",
            "bin",
        )
        return map_groups(
            partitioned,
            ["group"],
            ["rank"],
            partial(_pack_partition, capacity=capacity),
            _PLACEMENT_SCHEMA,
        )

    num_partitions = max(1, math.ceil(items.count() / partition_size))
    ranked = with_row_number(
        items, None, [-col("length"), "doc_id", "key"], "rank", start=0
    )
    initial = pack(ranked.withColumn("bin", col("rank")), col("rank") % num_partitions)
    placements = materialize(initial, "places")

    needs_repack = (col("gap") > 0) & ~col("is_full")
    best_num_bins = math.inf
    for round_idx in range(max_rounds):
        num_pending, num_bins = placements.agg(
            count_if(needs_repack), count_if(col("offset") == 0)
        ).first()
        if num_pending == 0 or num_bins >= best_num_bins:
            break
        # Keep each sequence intact so a new partition can fall back to its existing packing.
        num_new_partitions = math.ceil(num_pending / partition_size)
        new_partition = num_partitions + pmod(
            xxhash64("bin", lit(round_idx)), num_new_partitions
        )
        finalized = placements.filter(~needs_repack).withColumn("gap", lit(0))
        placements = materialize(
            finalized.union(pack(placements.filter(needs_repack), new_partition)),
            "places",
        )
        num_partitions = num_partitions + num_new_partitions
        best_num_bins = num_bins
    return placements


def _pack_partition(rows: Rows, capacity: int) -> Rows:
    """Pack a partition sorted longest first, keeping its current bins unless fewer are found."""
    partitions, keys, ranks, lengths, current_bins = zip(*rows)
    repacked_bins = [ranks[item] for item in best_fit(lengths, capacity)]
    bins = min(current_bins, repacked_bins, key=lambda assignment: len(set(assignment)))
    bin_loads: Counter[int] = Counter()
    offsets = []
    for bin_id, length in zip(bins, lengths):
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
    optimality_gap = len(bin_loads) - lower_bound(lengths, capacity)
    for *item, bin_id, offset in zip(partitions, keys, ranks, lengths, bins, offsets):
        yield *item, bin_id, offset, bin_loads[bin_id] == capacity, optimality_gap
