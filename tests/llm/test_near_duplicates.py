"""Tests for near-duplicate clustering against brute-force pairwise alignment."""

import random
from bisect import bisect_left
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tardygrade.llm import near_duplicates
from tardygrade.llm.components import connected_components
from tardygrade.llm.near_duplicates import (
    BLOCK_SHINGLES,
    OrderMinHash,
    has_common_subsequence,
    hash_shingle_occurrences,
    near_duplicate_classes,
)
from tardygrade.llm.queries import duplicate_classes
from tardygrade.llm.tasks import map_groups
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, read_table_rows, tokenize, words

SYMBOL_LISTS = st.lists(st.integers(0, 4), max_size=14)


def longest_common_subsequence(a, b):
    positions, tails = defaultdict(list), []
    for pos, symbol in enumerate(b):
        positions[symbol].append(pos)
    for symbol in a:
        for pos in reversed(positions[symbol]):
            length = bisect_left(tails, pos)
            tails[length : length + 1] = [pos]
    return len(tails)


def cluster_brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        terms = tokenize(text) or [text or ""]
        shingles[doc_id] = [
            hash(tuple(terms[pos : pos + 5])) for pos in range(max(len(terms) - 4, 1))
        ]
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if (
            5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and shingle_sets[id_a] & shingle_sets[id_b]
        ):
            if 9 * longest_common_subsequence(a, b) >= 4 * (len(a) + len(b)):
                low, high = sorted((cluster_ids[id_a], cluster_ids[id_b]))
                cluster_ids = {
                    key: low if value == high else value
                    for key, value in cluster_ids.items()
                }
    return [
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(SYMBOL_LISTS, SYMBOL_LISTS)
def test_banded_alignment_matches_reference_lcs(a, b):
    lcs_length = longest_common_subsequence(a, b)
    for min_length in range(12):
        assert has_common_subsequence(np.array(a), np.array(b), min_length) == (
            lcs_length >= min_length
        )


@pytest.mark.parametrize("moved", [100, 3000])
def test_aligns_long_sequences_with_narrow_and_wide_bands(moved):
    symbols = np.arange(30_000)
    rotated = np.roll(symbols, moved)
    assert has_common_subsequence(symbols, rotated, 26_000) and has_common_subsequence(
        rotated[:-500], symbols, 26_000
    )
    assert has_common_subsequence(symbols, rotated, 30_000 - moved)
    assert not has_common_subsequence(symbols, rotated, 30_001 - moved)


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=4000)

    def compute_collision_rate(a, b):
        shingles = (
            minhash.shingles([word.encode() for word in tokens]) for tokens in (a, b)
        )
        return np.equal(
            *(minhash.sketch(hash_shingle_occurrences(seq)) for seq in shingles)
        ).mean()

    tokens = words(904, 1)
    assert compute_collision_rate(
        tokens, tokens[:804] + words(100, 2)
    ) == pytest.approx(0.8**4, abs=0.04)
    assert compute_collision_rate(tokens, tokens[452:] + tokens[:452]) == pytest.approx(
        2 / 2**4, abs=0.04
    )
    assert compute_collision_rate(tokens, tokens * 2) == pytest.approx(0.5**4, abs=0.04)


def test_connected_components_resolves_long_chain_to_one_root(spark):
    nodes = random.Random(1).sample(range(-20, 20), 40)
    edges = [*zip(nodes, nodes[1:]), (50, 51), (51, 50), (60, 60)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint")
    )
    assert sorted(roots_df.collect()) == [
        *((node, -20) for node in range(-19, 20)),
        (51, 50),
    ]


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 20_000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rng = random.Random(4)
    texts = [words(120, 0), words(120, 1)]
    for i in range(80):
        variant = list(rng.choice(texts))
        for word in words(rng.randrange(5), 100 + i):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randrange(2)] = [word]
        texts.append(variant)
    texts.append(texts[0][60:] + texts[0][:60])
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    result_df = near_duplicate_classes(
        documents(spark, rows), block_shingles=block_shingles
    )
    assert_same_rows(result_df.collect(), cluster_brute_force(rows))


def test_prunes_candidates_that_share_only_boilerplate(spark, monkeypatch):
    input_counts = []

    def spy_map_groups(tiles_df, *args):
        input_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    # With 200 boilerplate shingles, two texts match if they have at most 50 unique words combined.
    unique_word_counts = [40] * 200 + [24, 26, 26, 27]
    rows = [
        (n, " ".join(words(204, 0) + words(count, n + 1)))
        for n, count in enumerate(unique_word_counts)
    ]
    rows += [(300 + n, rows[n][1] + " again") for n in range(10)]
    result_df = near_duplicate_classes(documents(spark, rows), block_shingles=20_000)
    assert_same_rows(result_df.collect(), cluster_brute_force(rows))
    assert input_counts[1] < len(rows) <= input_counts[0]


def test_pruning_keeps_candidates_at_similarity_threshold(spark):
    unique_word_counts = [24, 26, 27, 40]
    rows = [
        (n, " ".join(words(204, 0) + words(count, n + 1)))
        for n, count in enumerate(unique_word_counts)
    ]
    members_df = documents(spark, rows).selectExpr(
        "0 pivot", "doc_id", "doc_id class_id", "binary(text) text"
    )
    candidates_df = near_duplicates._filter_linkable_members(members_df, OrderMinHash())
    assert sorted(row.doc_id for row in candidates_df.collect()) == [0, 1]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(words(60_000, 1))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "??"),
        (5, "Two words"),
        (6, "two, words!"),
    ]
    rows += [
        (7, long_text),
        (8, long_text + " end"),
        (9, long_text[:200_000] + " ".join(words(35_000, 2))),
    ]
    result_df = near_duplicate_classes(
        documents(spark, [*rows, rows[5], (None, long_text)])
    )
    expected = [*cluster_brute_force(rows), (6, 5, True), (None, None, False)]
    assert_same_rows(result_df.collect(), expected)
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_sample_corpus_clusters_match_brute_force(spark, medium_folder):
    expected = cluster_brute_force(
        read_table_rows(medium_folder, "documents", "doc_id", "text")
    )
    assert_same_rows(duplicate_classes(spark, medium_folder).collect(), expected)
