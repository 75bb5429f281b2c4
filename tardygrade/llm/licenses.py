"""Detect short licence notices in documents using fuzzy matching.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so by the pigeonhole principle at
least one seed matches exactly in every occurrence. An Aho-Corasick automaton finds all seeds in a
single pass, and bounded edit-distance matching then verifies the text around each hit.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import regex
from pyspark.sql import DataFrame

from tardygrade.llm.tasks import Rows, map_rows
from tardygrade.llm.words import TERM, terms, utf8

_SCHEMA = (
    "doc_id bigint, n_words bigint, matches array<struct<start: bigint, end: bigint, "
    "word: bigint, label: string, phrase: string, edits: int, score: double>>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a licence, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# The names of the most common licences.
LICENSE_NAMES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 1),
    Notice("cc-by", "cc by", 0),
    Notice("mit", "mit license", 1),
)

# The common licence names, plus the names and distinctive phrases of other licences.
NOTICES = (
    *LICENSE_NAMES,
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("mit-grant", "permission is hereby granted free of charge", 4),
    Notice("creative-commons", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan the full text of ``docs`` (doc_id, text) for licence notices, without a shuffle.

    Texts and phrases are normalized to terms joined by single spaces, and matches align with word
    boundaries. Returns doc_id, n_words and matches in text order. Each match has its span in code
    points (end exclusive), the index of its first word, the notice's label and phrase, the edit
    distance and the score 1 - edits / length. All exact matches are reported; a fuzzy match is
    reported only if no better match of the same notice overlaps it.

    Each input row produces one output row, regardless of id. Null text is treated as empty, and
    other columns are ignored.
    """
    for notice in notices:
        if not 0 <= notice.max_edits < len(_normalize_phrase(notice.phrase)):
            raise ValueError(f"{notice} must allow fewer edits than it has characters")

    def scan_partition(rows: Rows) -> Rows:
        finder = NoticeFinder(notices)
        return ((doc_id, *finder.scan(text)) for doc_id, text in rows)

    return map_rows(docs.select("doc_id", utf8()), scan_partition, _SCHEMA)


class NoticeFinder:
    """Matches notices using a seed automaton and fuzzy patterns, compiled once per task."""

    def __init__(self, notices: Sequence[Notice]):
        self._phrases = {notice: _normalize_phrase(notice.phrase) for notice in notices}
        self._patterns = {
            notice: [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in self._phrases.items()
        }
        offsets_by_seed = defaultdict(list)
        for notice, phrase in self._phrases.items():
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                offsets_by_seed[phrase[start:end]].append((notice, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, notice_offsets in offsets_by_seed.items():
            self._seeds.add_word(seed, notice_offsets)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches for ``text``."""
        words = terms(text)
        normalized = f" {b' '.join(words).decode(errors='replace')} "
        candidates = defaultdict(set)
        for seed_end, notice_offsets in (
            self._seeds.iter(normalized) if self._phrases else ()
        ):
            for notice, end_in_phrase in notice_offsets:
                candidates[notice].add(seed_end - end_in_phrase)
        matches = [
            (start, end, notice, edits)
            for notice, starts in candidates.items()
            for edits, start, end in _select_best_matches(
                self._verify(normalized, notice, starts), len(normalized)
            )
        ]
        return len(words), (
            sorted(self._in_original(text, normalized, matches)) if matches else []
        )

    def _verify(
        self, normalized: str, notice: Notice, starts: set[int]
    ) -> Iterator[tuple]:
        """Yield (edits, start, end) for each matching word-aligned span near a candidate start."""
        max_edits = notice.max_edits
        length = len(self._phrases[notice])
        patterns = self._patterns[notice]
        boundaries = {
            pos
            for start in starts
            for pos in _find_nearby_spaces(normalized, start - 1, max_edits)
        }
        for start in (pos + 1 for pos in boundaries):
            for end in _find_nearby_spaces(normalized, start + length, max_edits):
                candidate = normalized[start:end]
                if patterns[-1].fullmatch(candidate):
                    yield sum(
                        not pattern.fullmatch(candidate) for pattern in patterns
                    ), start, end

    def _in_original(
        self, text: bytes, normalized: str, matches: list[tuple]
    ) -> Iterator[tuple]:
        spans = [word.span() for word in TERM.finditer(text.decode(errors="replace"))]
        word_starts = list(accumulate(len(word) + 1 for word in normalized.split(" ")))
        for start, end, notice, edits in matches:
            first = bisect_right(word_starts, start) - 1
            last = bisect_right(word_starts, end) - 1
            score = 1 - edits / len(self._phrases[notice])
            yield spans[first][0], spans[last][
                1
            ], first, notice.label, notice.phrase, edits, score


def _normalize_phrase(phrase: str) -> str:
    return b" ".join(terms(phrase.encode())).decode()


def _find_nearby_spaces(text: str, offset: int, max_distance: int) -> Iterator[int]:
    positions = range(
        max(offset - max_distance, 0), min(offset + max_distance + 1, len(text))
    )
    return (pos for pos in positions if text[pos] == " ")


def _select_best_matches(
    matches: Iterator[tuple[int, int, int]], text_length: int
) -> Iterator[tuple]:
    covered = bytearray(text_length)
    for edits, start, end in sorted(matches):
        if edits == 0 or not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            yield edits, start, end
