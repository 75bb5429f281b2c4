"""Tests for similarity digests against brute-force entropy and popularity scores."""

import math
from collections import Counter

import numpy as np
import pytest

from tardygrade.llm import digests
from tardygrade.llm.digests import Digester, entropy_classes, digest_similarity
from tests.llm.corpora import documents, prose

CORPUS = [prose(300, seed) for seed in range(30)]


@pytest.fixture(scope="module")
def digester(spark):
    return Digester.fit(documents(spark, [*enumerate(CORPUS), (None, None)]))


def test_sliding_window_entropy_matches_brute_force():
    text = (prose(6500, 1) + "a" * 40).encode() + bytes(range(40))
    windows = (text[start : start + 32] for start in range(len(text) - 31))
    entropies = [
        -sum(n / 32 * math.log2(n / 32) for n in Counter(w).values()) for w in windows
    ]
    assert np.abs(entropy_classes(text) - 200 * np.array(entropies)).max() < 1.01
    assert [len(entropy_classes(b"x" * length)) for length in (0, 31, 32, 33)] == [
        0,
        0,
        1,
        2,
    ]


def test_selects_features_by_rarity_and_popularity_score(digester):
    class_counts = Counter(
        class_id
        for text in CORPUS
        for class_id in entropy_classes(text.encode()).tolist()
    )
    text = CORPUS[0].encode()
    rank_keys = [
        (class_counts[class_id], -class_id)
        for class_id in entropy_classes(text).tolist()
    ]
    neighbourhoods = (
        range(pos, pos + digests.NEIGHBOURHOOD) for pos in range(len(rank_keys) - 31)
    )
    popularity = Counter(
        min(positions, key=rank_keys.__getitem__) for positions in neighbourhoods
    )
    expected = sorted(
        pos for pos, count in popularity.items() if count >= digests.MIN_POPULARITY
    )
    assert digester.feature_starts(text) == expected


@pytest.mark.parametrize("length", [7, 60, 600, 30_000])
def test_similarity_decreases_as_overlap_shrinks(digester, length):
    text = prose(length, 100).encode()
    other_text = prose(length, 101).encode()
    base_digest = digester.digest(text)
    split_points = (int(overlap * len(text)) for overlap in (0.9, 0.5, 0))
    mixed_digests = [
        digester.digest(text[:pos] + other_text[pos:]) for pos in split_points
    ]
    high_score, mid_score, low_score = (
        digest_similarity(base_digest, digest) for digest in mixed_digests
    )
    assert 1 >= high_score > mid_score > 0.15 and low_score < 0.05
    assert digest_similarity(mixed_digests[1], base_digest) == mid_score


def test_handles_edge_case_rows(spark, digester):
    rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (None, CORPUS[0]),
        (4, CORPUS[0]),
        (4, CORPUS[0]),
    ]
    rows += [(5, "a" * 500_000), (6, "a" * 500_000 + CORPUS[1]), (7, "extra")]
    docs_df = documents(spark, rows)
    fingerprints = dict(digester.fingerprints(docs_df).collect())
    assert (
        fingerprints[1] == fingerprints[2] == ""
        and fingerprints[None] == fingerprints[4]
    )
    assert len({fingerprints[n] for n in range(2, 8)}) == 6

    comparisons = digester.compare(docs_df, "text", ["key"]).collect()
    assert len(comparisons) == len(rows)
    for row in comparisons:
        assert (row.fingerprint, *row.key) == (
            fingerprints[row.doc_id],
            fingerprints[7],
            row.doc_id == 7,
        )
    assert digest_similarity("", "") == 1
    empty_df = documents(spark, [])
    assert Digester.fit(empty_df).fingerprints(empty_df).count() == 0
