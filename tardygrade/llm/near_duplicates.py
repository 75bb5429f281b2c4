"""Near-duplicate clustering with Order MinHash (Marçais et al., 2019) and banded alignment.

Each text is represented as a sequence of word shingles. A sketch samples the smallest shingles
under one hash function, distinguishing repeated shingles by occurrence index, and preserves their
text order. Texts that share a sketch are candidates. They are *linked* if an alignment of their
shingles matches at least ``threshold`` of its columns. When shingle order is the same, this equals
Jaccard similarity; reordered passages lower the score.

Candidate pairs are never materialized. Exact duplicates are excluded first. Each bucket of equal
sketches is assigned to its minimum doc_id, the pivot, and the documents in a pivot's buckets form
its canopy. A text is shuffled once per pivot, and a task links candidates that are not already
connected. A canopy too large for one task is split into blocks that each include the pivot.
Residual members, those still outside the canopy's largest class, are then compared with every
block, so splitting loses no links. Boilerplate can produce many residual members, so they are
first pruned with a shingle count filter that rules out most of them without false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from tardygrade.llm.components import connected_components
from tardygrade.llm.sieve import filter_possible_matches, bloom_anti_join
from tardygrade.llm.tasks import Rows, all_of, map_groups, map_rows, materialize, one_of
from tardygrade.llm.words import (
    run_starts,
    mix_hashes,
    terms,
    utf8,
    window_hashes,
    word_hashes,
)

BLOCK_SHINGLES = 2_000_000

# Base weight added to every text, however short, to bound the number of texts per block.
_TEXT_WEIGHT = 4_000
# Pruning residual members costs about as much as replicating their canopy this many times.
_FEW_STRAY_BLOCKS = 4
# Band radii to try before falling back to the full-width alignment.
_NARROW_BANDS = (256, 2048, 16_384)
_KEYS_AT_ONCE = 1 << 21
_LINKS = "node bigint, root bigint"


@dataclass(frozen=True)
class OrderMinHash:
    """Configuration for sketching and comparing texts.

    A pair with similarity ``s`` shares a given sketch with probability about ``s ** sample``. With
    the defaults, the false negative rate at the threshold is 3 in 100,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sample: int = 4
    sketches: int = 20
    seed: int = 42

    def shingles(self, words: list[bytes]) -> np.ndarray:
        """Return the shingle hashes of ``words``. Input shorter than a shingle yields one hash."""
        return window_hashes(word_hashes(words), min(self.shingle_words, len(words)))

    def sketch(self, hashes: np.ndarray) -> np.ndarray:
        """Return one hash per sketch, combining the smallest occurrence hashes in text order."""
        salts = mix_hashes(
            np.arange(1, self.sketches + 1, dtype=np.uint64) + np.uint64(self.seed)
        )
        factors = (salts.astype(np.uint32) | np.uint32(1))[:, None]
        hashes32 = hashes.astype(np.uint32)
        positions = np.empty((self.sketches, min(self.sample, len(hashes))), np.intp)
        step = max(1, _KEYS_AT_ONCE // len(hashes))
        for start in range(0, self.sketches, step):
            keys = factors[start : start + step] * hashes32
            rows = np.arange(len(keys))
            for sample_idx in range(positions.shape[1]):
                positions[start : start + step, sample_idx] = min_positions = (
                    keys.argmin(axis=1)
                )
                keys[rows, min_positions] = 2**32 - 1
        positions.sort(axis=1)
        order_weights = mix_hashes(
            np.arange(1, positions.shape[1] + 1, dtype=np.uint64)
        )
        return (hashes[positions] @ (order_weights | np.uint64(1)) + salts).view(
            np.int64
        )

    def matches_needed(self, lengths):
        """Return the aligned shingles required to link pairs with these combined ``lengths``."""
        return np.ceil(lengths * self.threshold / (1 + self.threshold) - 1e-9).astype(
            np.int64
        )


def hash_shingle_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence index."""
    order = shingles.argsort(kind="stable")
    bounds = run_starts(shingles[order])
    occurrence_idx = np.zeros(len(shingles), np.uint64)
    if len(bounds) <= len(shingles):
        occurrence_idx[order] = np.arange(len(shingles)) - bounds[:-1].repeat(
            np.diff(bounds)
        )
    return mix_hashes(shingles + mix_hashes(occurrence_idx))


def has_common_subsequence(a: np.ndarray, b: np.ndarray, min_length: int) -> bool:
    """Return whether two sequences have a common subsequence of at least ``min_length`` symbols.

    Any such alignment stays within a band around the diagonal, so only that band is computed.
    Symbols missing from the other sequence, and the common prefix and suffix, are removed first.
    """
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    for _ in range(2):
        shorter_len = min(len(a), len(b))
        prefix_len = int(np.append(a[:shorter_len] != b[:shorter_len], True).argmax())
        a, b, min_length = (
            a[prefix_len:][::-1],
            b[prefix_len:][::-1],
            min_length - prefix_len,
        )
    if min_length <= 0 or min_length > min(len(a), len(b)):
        return min_length <= 0

    max_radius = min(len(a), len(b)) - min_length
    radii = [radius for radius in _NARROW_BANDS if 8 * radius < max_radius]
    return any(
        _aligns_within_band(a, b, min_length, radius) for radius in (*radii, max_radius)
    )


def _aligns_within_band(
    a: np.ndarray, b: np.ndarray, min_length: int, radius: int
) -> bool:
    """Check for ``min_length`` matches in a band extending ``radius`` past the length difference."""
    left = radius + max(len(a) - len(b), 0)
    right = radius + max(len(b) - len(a), 0)
    lcs = np.zeros(len(b) + 1, np.int32)
    for row, symbol in enumerate(a):
        low = max(0, row - left)
        high = min(len(b), row + right + 1)
        scores = np.maximum(
            lcs[low + 1 : high + 1], lcs[low:high] + (b[low:high] == symbol)
        )
        np.maximum.accumulate(scores, out=lcs[low + 1 : high + 1])
        if lcs[high] >= min_length or row + 1 - lcs[high] > len(a) - min_length:
            break
    return bool(lcs[high] >= min_length)


def near_duplicate_classes(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group ``docs`` (doc_id, text) into classes of directly or transitively linked texts.

    Returns one row per input row: doc_id, class_id (the minimum id in the class) and is_duplicate.
    Texts are compared by their terms, without truncation. A text with no terms matches only its
    exact duplicates, and null text is treated as empty. Rows that share a doc_id count as one
    document, which can be linked through any of its texts. A row with a null doc_id has a null
    class_id and is not marked as a duplicate. Other columns are ignored.

    Args:
        block_shingles: Target size of a comparison block, in shingles. Does not affect results.
    """
    roots = _find_class_roots(docs, minhash, block_shingles).withColumnRenamed(
        "node", "doc_id"
    )
    return (
        docs.select("doc_id")
        .join(roots, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("root", "doc_id").alias("class_id"),
            col("root").isNotNull().alias("is_duplicate"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate ``docs``, keeping all columns of the row with the minimum doc_id in each class.

    If several rows share that id, one with the smallest text is kept. Rows with a null doc_id are
    deduplicated by exact text.
    """
    duplicates = _find_class_roots(docs, minhash, BLOCK_SHINGLES).withColumnRenamed(
        "node", "doc_id"
    )
    deduplicated = bloom_anti_join(docs, duplicates, "doc_id")
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return deduplicated
    rows = deduplicated.select("doc_id", struct("*").alias("row"))
    fallback_key = when(col("doc_id").isNull(), sha2(utf8("row.text"), 256))
    canonical_row = min_by("row", utf8("row.text"))
    return (
        rows.groupBy("doc_id", fallback_key)
        .agg(canonical_row.alias("row"))
        .select("row.*")
    )


def _find_class_roots(
    docs: DataFrame, minhash: OrderMinHash, block_shingles: int
) -> DataFrame:
    """Return (node, root) for every document whose id is not the minimum in its class."""
    texts = docs.select("doc_id", utf8().alias("text")).filter(
        col("doc_id").isNotNull()
    )
    sketches = materialize(_compute_sketches(texts, minhash), "sketches")
    duplicates = sketches.join(
        _find_shared_keys(sketches, "content", "root"), "content"
    ).filter("doc_id > root")
    duplicates = materialize(
        duplicates.select("doc_id", "content", "root"), "exact-copies"
    )
    unique_docs = sketches.join(duplicates, ["doc_id", "content"], "anti")

    def find_links(tile: Rows) -> Rows:
        return _link_tile(tile, minhash)

    members = _build_canopies(unique_docs, texts, block_shingles)
    is_pivot = col("doc_id") == col("pivot")
    blocks = when(is_pivot, all_of("blocks")).otherwise(one_of("blocks", "doc_id"))
    tiles = members.select(
        "pivot",
        explode(blocks).alias("block"),
        "doc_id",
        lit(True).alias("is_query"),
        "text",
    )
    links = map_groups(tiles, ["pivot", "block"], ["doc_id"], find_links, _LINKS)
    roots = connected_components(links.union(duplicates.select("doc_id", "root")))

    split_members = members.filter("blocks > 1")
    if split_members.isEmpty():
        return roots
    tiles = _build_comparison_tiles(split_members, roots, minhash, block_shingles)
    links = map_groups(
        tiles, ["pivot", "stray_block", "block"], ["class_id"], find_links, _LINKS
    )
    return connected_components(roots.union(links))


def _compute_sketches(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_rows(rows: Rows) -> Rows:
        for doc_id, text in rows:
            words = terms(text)
            content_hash = xxhash.xxh3_128_digest(b" ".join(words) or text)
            hashes = (
                minhash.sketch(hash_shingle_occurrences(minhash.shingles(words)))
                if words
                else None
            )
            yield doc_id, content_hash, len(words) + _TEXT_WEIGHT, hashes

    schema = "doc_id bigint, content binary, weight bigint, sketches array<bigint>"
    return map_rows(texts, sketch_rows, schema)


def _find_shared_keys(
    df: DataFrame, key: str, min_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Return the ``key`` values shared by multiple ids, with the minimum id as ``min_col``.

    The result is materialized because Spark's skew join optimization only applies to plain inputs.
    """
    bounds = df.groupBy(key).agg(
        F.min(id_col).alias(min_col), F.max(id_col).alias("last")
    )
    return materialize(
        bounds.filter(col(min_col) < col("last")).drop("last"), f"shared-{key}"
    )


def _build_canopies(
    sketches: DataFrame, texts: DataFrame, block_shingles: int
) -> DataFrame:
    """Return the pivot, its block count, doc_id, weight and text for each canopy member."""
    buckets = sketches.select("doc_id", "weight", explode("sketches").alias("bucket"))
    members = (
        buckets.join(_find_shared_keys(buckets, "bucket", "pivot"), "bucket")
        .groupBy("pivot", "doc_id")
        .agg(F.max("weight").alias("weight"))
    )
    members = materialize(members, "canopy-members")
    sizes = members.groupBy("pivot").agg(
        ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    with_sizes = members.join(materialize(sizes, "canopy-sizes"), "pivot")
    return materialize(
        with_sizes.join(filter_possible_matches(texts, members, "doc_id"), "doc_id"),
        "canopies",
    )


def _find_unresolved_members(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return members of multi-class canopies, with each canopy's largest class and block counts."""
    residual_weight = F.sum("weight") - F.max("weight")
    pivots = (
        members.groupBy("pivot", "class_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(struct("weight", "class_id"))["class_id"].alias("largest"),
            ceil(F.sum("weight") / block_shingles).alias("blocks"),
            ceil(residual_weight / block_shingles).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    members = members.select("pivot", "doc_id", "class_id", "weight", "text")
    members = members.join(materialize(pivots, "unsettled-pivots"), "pivot")
    return materialize(members, "unsettled-canopies")


def _filter_linkable_members(members: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Prune members that cannot reach the similarity threshold with any text in another class.

    A shingle found in no other class is an unmatched column in any cross-class alignment. The
    other text adds at least the canopy's minimum per-member count of such shingles.
    """

    def extract_shingles(rows: Rows) -> Rows:
        for *ids, text in rows:
            yield *ids, hash_shingle_occurrences(
                minhash.shingles(terms(text) or [text])
            ).view(np.int64)

    keys = ["doc_id", "version"]
    members = members.withColumn("version", xxhash64("text"))
    doc_shingles = map_rows(
        members.select(*keys, "class_id", "text").distinct(),
        extract_shingles,
        "doc_id bigint, version bigint, class_id bigint, shingles array<bigint>",
    )
    shingles = materialize(
        doc_shingles.withColumn("length", size("shingles")), "shingles"
    ).select(*keys, "class_id", "length", explode("shingles").alias("shingle"))
    counts = (
        shingles.join(
            _find_shared_keys(shingles, "shingle", "first", "class_id"),
            "shingle",
            "semi",
        )
        .groupBy(*keys, "length")
        .agg(count("*").alias("matchable"))
    )
    counts = materialize(counts, "matchable-shingles")
    min_unmatched = (
        members.join(counts.drop("version"), "doc_id")
        .groupBy("pivot")
        .agg(F.min(col("length") - col("matchable")).alias("fewest_unmatched"))
    )
    min_alignment_length = col("length") + col("fewest_unmatched")
    return (
        members.join(counts.hint("shuffle_hash"), keys)
        .join(materialize(min_unmatched, "fewest-unmatched"), "pivot")
        .filter(col("matchable") >= minhash.threshold * min_alignment_length - 1e-6)
    )


def _build_comparison_tiles(
    members: DataFrame, roots: DataFrame, minhash: OrderMinHash, block_shingles: int
) -> DataFrame:
    """Pair each block of residual members (outside the largest class) with every canopy block."""
    clustered = members.join(roots, col("doc_id") == col("node"), "left")
    clustered = clustered.withColumn("class_id", coalesce("root", "doc_id"))
    clustered = _find_unresolved_members(clustered, block_shingles)
    needs_pruning = col("stray_blocks") > _FEW_STRAY_BLOCKS
    if not clustered.filter(needs_pruning).isEmpty():
        pruned = _find_unresolved_members(
            _filter_linkable_members(clustered.filter(needs_pruning), minhash),
            block_shingles,
        )
        clustered = clustered.filter(~needs_pruning).unionByName(pruned)

    def replicate(df: DataFrame, residual_blocks, blocks, is_query: bool) -> DataFrame:
        df = df.withColumn("stray_block", explode(residual_blocks))
        df = df.withColumn("block", explode(blocks))
        query_flag = lit(is_query).alias("is_query")
        return df.select(
            "pivot", "stray_block", "block", "class_id", query_flag, "text"
        )

    residuals = clustered.filter("class_id != largest")
    queries = replicate(
        residuals, one_of("stray_blocks", "doc_id"), all_of("blocks"), True
    )
    return queries.union(
        replicate(clustered, all_of("stray_blocks"), one_of("blocks", "doc_id"), False)
    )


def _link_tile(tile: Rows, minhash: OrderMinHash) -> Rows:
    """Return links between the query rows of a tile (class_id, is_query, text) and all its rows."""
    initial_classes, is_query, texts = zip(*dict.fromkeys(tile))
    shingles = [minhash.shingles(terms(text) or [text]) for text in texts]
    occurrence_hashes = [hash_shingle_occurrences(hashes) for hashes in shingles]
    sketches = np.array([minhash.sketch(hashes) for hashes in occurrence_hashes])
    lengths = np.array([len(hashes) for hashes in occurrence_hashes])
    unique_hashes, inverse = np.unique(
        np.concatenate(occurrence_hashes), return_inverse=True
    )
    shingle_ids = np.split(inverse, lengths.cumsum()[:-1])

    classes = np.array(initial_classes)
    pending = np.ones(len(texts), bool)
    in_query = np.zeros(len(unique_hashes), bool)
    for query in np.flatnonzero(is_query):
        pending[query] = False
        required = minhash.matches_needed(lengths + lengths[query])
        eligible = pending & (classes != classes[query])
        eligible &= required <= np.minimum(lengths, lengths[query])
        candidates = np.flatnonzero(
            eligible & (sketches == sketches[query]).any(axis=1)
        )
        if len(candidates) == 0:
            continue
        # The unordered shingle overlap is an upper bound on the number of aligned matches.
        in_query[shingle_ids[query]] = True
        hits = in_query[np.concatenate([shingle_ids[idx] for idx in candidates])]
        in_query[shingle_ids[query]] = False
        starts = lengths[candidates].cumsum() - lengths[candidates]
        for idx in candidates[
            np.add.reduceat(hits, starts, dtype=np.int64) >= required[candidates]
        ]:
            low, high = sorted(classes[[query, idx]])
            if low != high and has_common_subsequence(
                shingles[query], shingles[idx], required[idx]
            ):
                classes[classes == high] = low
    return (
        (node, root)
        for node, root in zip(initial_classes, classes.tolist())
        if node != root
    )
