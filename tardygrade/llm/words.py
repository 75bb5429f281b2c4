"""Words and hashes of word sequences, as columns and inside tasks.

A *term* is a run of anything but ASCII punctuation, spaces and control characters, with A-Z in
lower case. Other letters keep their case, so terms do not depend on a Unicode version.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_TERM_BYTES = bytes(
    code if TERM.match(chr(code)) else 32 for code in range(256)
).lower()
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def utf8(text: str = "text") -> Column:
    """The bytes of a text column, with null as empty."""
    return coalesce(col(text).cast("string"), lit("")).cast("binary")


def raw_terms(text: Column) -> Column:
    """The terms of a text before ``fold_case``. Null has none."""
    return regexp_extract_all(coalesce(text, lit("")), lit(TERM.pattern), 0)


def fold_case(word: Column) -> Column:
    """Lower-case A-Z alone. The slow ``translate`` is left for capitalised non-ASCII words."""
    return (
        when(octet_length(word) == length(word), lower(word))
        .when(~word.rlike("[A-Z]"), word)
        .otherwise(translate(word, ascii_uppercase, ascii_lowercase))
    )


def spaced_terms(text: bytes) -> bytes:
    """``text`` with its terms in place and spaces for everything else."""
    return text.translate(_TERM_BYTES)


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text."""
    return spaced_terms(text).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive words, in time linear in the text."""
    count = len(hashes) - width + 1
    if count <= 0:
        return hashes[:0]
    sums = np.zeros(len(hashes) + 1, np.uint64)
    (hashes * _powers(_BASE, len(hashes))).cumsum(out=sums[1:])
    return (sums[width:] - sums[:count]) * _powers(_INVERSE_BASE, count)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)
    return mixed ^ (mixed >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, followed by the number of values."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    return changes.nonzero()[0]


def merge_spans(spans) -> list[tuple[int, int]]:
    """Join the ``(start, end)`` spans that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
