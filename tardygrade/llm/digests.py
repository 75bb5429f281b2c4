"""Similarity digests from statistically improbable features (Roussev, 2010).

Each sliding byte window is assigned an entropy class, and the classes are ranked by corpus
frequency. A window is selected as a feature if it is the rarest in enough of the neighbourhoods
that contain it. Features are inserted into a sequence of small Bloom filters, and two digests are
compared by how far their bit overlap exceeds the overlap expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardygrade.llm.tasks import Rows, map_rows, python_column
from tardygrade.llm.words import run_starts, sliding_minimum, utf8

# The published sizes target files. They are halved here so short documents also yield features.
WINDOW_BYTES = 32
NEIGHBOURHOOD = 32
MIN_POPULARITY = 8
# Texts below this size have too few features to compare, so all their short windows are added.
SHORT_TEXT_BYTES = 128
SHORT_WINDOW_BYTES = 6

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
ENTROPY_CLASSES = 1001

_BIT_SHIFTS = np.arange(0, 55, 11, dtype=np.uint64)
_CHANCE_DEVIATIONS = 4
_WINDOW_BATCH_SIZE = 1 << 15
_FILTER_BATCH_SIZE = 256
# c * log2(c) in fixed point, so rounding errors do not carry over from earlier windows.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_TERMS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 4096).astype(
    np.int32
)
_ENTROPY_TERM_DELTAS = np.diff(_ENTROPY_TERMS, prepend=0).astype(np.int32)


def entropy_classes(text: bytes) -> np.ndarray:
    """Return each window's entropy class, from 0 (one repeated byte) to 1000 (all distinct)."""
    starts = range(0, len(text) - WINDOW_BYTES + 1, _WINDOW_BATCH_SIZE)
    blocks = (
        text[start : start + _WINDOW_BATCH_SIZE + WINDOW_BYTES - 1] for start in starts
    )
    entropy_sums = np.concatenate(
        [_ENTROPY_TERMS[:0], *map(_rolling_entropy_sums, blocks)]
    )
    return (
        ENTROPY_CLASSES - 1 - entropy_sums * (ENTROPY_CLASSES - 1) // _ENTROPY_TERMS[-1]
    )


@dataclass(frozen=True)
class Digester:
    """Computes similarity digests using a fixed ranking of entropy classes (0 is the rarest).

    Digests are comparable only if they were computed with the same ``ranks``, so ``save`` the
    ranking alongside any persisted digests.
    """

    ranks: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Digester:
        """Rank entropy classes by window count across the corpus, higher entropy first on ties."""

        def count_windows(rows: Rows) -> Rows:
            counts = np.zeros(ENTROPY_CLASSES, np.int64)
            for (text,) in rows:
                counts += np.bincount(entropy_classes(text), minlength=ENTROPY_CLASSES)
            return enumerate(counts.tolist())

        partial_counts = map_rows(
            docs.select(utf8()), count_windows, "entropy int, windows bigint"
        )
        totals = dict(partial_counts.groupBy("entropy").agg(F.sum("windows")).collect())
        sorted_classes = sorted(
            range(ENTROPY_CLASSES),
            key=lambda entropy: (totals.get(entropy, 0), -entropy),
        )
        return cls(np.argsort(sorted_classes))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ranking as a single-row table to the new directory ``path``."""
        spark.createDataFrame(
            [(self.ranks.tolist(),)], "ranks array<bigint>"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Digester:
        """Load a digester from a ranking written by ``save``."""
        return cls(np.array(spark.read.parquet(path).select("ranks").first().ranks))

    def feature_starts(self, text: bytes) -> list[int]:
        """Return the byte offsets of the features. Every non-empty text has at least one."""
        if len(text) <= WINDOW_BYTES:
            return [0] if text else []
        ranks = self.ranks[entropy_classes(text)]
        keys = (ranks << 32) + np.arange(len(ranks))
        min_keys = sliding_minimum(keys, min(NEIGHBOURHOOD, len(keys)))
        run_bounds = run_starts(min_keys)
        popularity = run_bounds[1:] - run_bounds[:-1]
        selected_indices = run_bounds[:-1][
            popularity >= min(MIN_POPULARITY, popularity.max())
        ]
        return (min_keys[selected_indices] & (2**32 - 1)).tolist()

    def digest(self, text: bytes) -> str:
        """Return the base64-encoded Bloom filters containing the text's distinct features."""
        windows = [
            text[start : start + WINDOW_BYTES] for start in self.feature_starts(text)
        ]
        if len(text) < SHORT_TEXT_BYTES:
            ends = range(SHORT_WINDOW_BYTES, len(text) + 1)
            windows += [text[end - SHORT_WINDOW_BYTES : end] for end in ends]
        features = np.fromiter(
            dict.fromkeys(map(xxhash.xxh3_64_intdigest, windows)), np.uint64
        )
        filters = np.zeros(
            (-(-len(features) // FEATURES_PER_FILTER), FILTER_BITS), bool
        )
        bit_indices = (features[:, None] >> _BIT_SHIFTS) % np.uint64(FILTER_BITS)
        filters[
            np.arange(len(features))[:, None] // FEATURES_PER_FILTER, bit_indices
        ] = True
        return base64.b64encode(np.packbits(filters)).decode()

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and fingerprint for each row of ``docs`` (doc_id, text), with no shuffle.

        Identical texts have identical fingerprints, regardless of id. Null text is treated as
        empty and yields an empty fingerprint. Other columns are ignored.
        """
        fingerprint = python_column(self.digest, "string", utf8())
        return docs.select("doc_id", fingerprint.alias("fingerprint"))

    def compare(
        self,
        df: DataFrame,
        text_col: str,
        other_cols: Sequence[str],
        keep_cols: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Compare ``text_col`` with each text column in ``other_cols``, row by row.

        Returns ``keep_cols``, fingerprint and, for each name in ``other_cols``, a struct of that
        text's fingerprint and similarity score (the ``likeness`` field). Null text is treated as
        empty. Digests are reused for texts that also appeared in the previous row.
        """

        def compare_rows(partition: Rows) -> Rows:
            digest_cache: dict[bytes, str] = {}
            for row in partition:
                texts = row[len(keep_cols) :]
                digest_cache = {
                    text: digest_cache.get(text) or self.digest(text) for text in texts
                }
                base_digest, *other_digests = map(digest_cache.get, texts)
                yield *row[: len(keep_cols)], base_digest, *(
                    (other, digest_similarity(base_digest, other))
                    for other in other_digests
                )

        fields = [f"`{name}` {dtype}" for name, dtype in df.select(*keep_cols).dtypes]
        fields += ["fingerprint string"]
        fields += [
            f"`{name}` struct<fingerprint: string, likeness: double>"
            for name in other_cols
        ]
        encoded_df = df.select(*keep_cols, *map(utf8, [text_col, *other_cols]))
        return map_rows(encoded_df, compare_rows, ", ".join(fields))


def digest_similarity(a: str, b: str) -> float:
    """Return the containment score of the smaller digest in the larger one, from 0 to 1.

    Each filter in the smaller digest is scored by its best overlap, scaled between the cutoff for
    chance overlap and the set-bit count of the sparser filter. Identical digests score 1, and an
    empty digest scores 0 against any non-empty one.
    """
    if a == b or not (a and b):
        return float(a == b)
    small, large = sorted(map(_unpack_filters, sorted((a, b))), key=np.ndarray.sum)
    small_bits = small.sum(axis=1, dtype=float)
    large_bits = large.sum(axis=1, dtype=float)
    weighted_score = 0.0
    for start in range(0, len(small), _FILTER_BATCH_SIZE):
        batch = slice(start, start + _FILTER_BATCH_SIZE)
        batch_bits = small_bits[batch, None]
        expected_overlap = batch_bits * large_bits / FILTER_BITS
        variance = (
            expected_overlap
            * (1 - batch_bits / FILTER_BITS)
            * (1 - large_bits / FILTER_BITS)
        )
        cutoff = expected_overlap + _CHANCE_DEVIATIONS * np.sqrt(variance)
        max_overlap = np.minimum(batch_bits, large_bits)
        scores = np.maximum(small[batch] @ large.T - cutoff, 0) / np.maximum(
            max_overlap - cutoff, 1e-9
        )
        weighted_score += (scores * max_overlap).max(axis=1).sum()
    return min(1.0, float(weighted_score / small_bits.sum()))


def _unpack_filters(digest: str) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(base64.b64decode(digest), np.uint8))
    return bits.reshape(-1, FILTER_BITS).astype(np.float32)


def _rolling_entropy_sums(block: bytes) -> np.ndarray:
    """Incrementally compute the sum of c * log2(c) over each sliding window's byte counts c."""
    n_steps = len(block) - WINDOW_BYTES
    shifted = np.ndarray((WINDOW_BYTES + 1, n_steps), np.uint8, block, strides=(1, 1))
    outgoing_counts = (
        (shifted[:-1] == shifted[0]).view(np.uint8).sum(axis=0, dtype=np.uint8)
    )
    incoming_counts = (
        (shifted[1:] == shifted[-1]).view(np.uint8).sum(axis=0, dtype=np.uint8)
    )
    deltas = np.empty(n_steps + 1, np.int32)
    deltas[0] = _ENTROPY_TERMS[
        np.bincount(np.frombuffer(block, np.uint8, WINDOW_BYTES))
    ].sum()
    np.subtract(
        _ENTROPY_TERM_DELTAS.take(incoming_counts),
        _ENTROPY_TERM_DELTAS.take(outgoing_counts),
        out=deltas[1:],
    )
    return deltas.cumsum(dtype=np.int32)
