"""Tests for sequence packing against reference token IDs and optimal bin counts."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tardygrade.llm.packing import best_fit, lower_bound, pack_documents
from tardygrade.llm.queries import TOKENIZER_FILE, packed_pieces
from tardygrade.llm.tokens import encode_texts, load_tokenizer
from tests.llm.corpora import documents, prose, read_table_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def decode_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    item, *rest = lengths
    feasible_bins = [i for i, load in enumerate(loads) if load + item <= capacity]
    choices = [(*loads[:i], loads[i] + item, *loads[i + 1 :]) for i in feasible_bins]
    return min(
        min_bin_count(rest, capacity, choice) for choice in [(*loads, item), *choices]
    )


def assert_contiguous_packing(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    fragments = [
        *"   \n\t\x1c\x85  ́'.,_7²×éßɏ中😀s",
        "'ll",
        "the",
        "Qzx",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    for texts in (random_texts, [""], ["", "a"], ["?"]):
        encoded = encode_texts(tokenizer, [text.encode() for text in texts])
        for text, ids in zip(texts, encoded, strict=True):
            assert (
                ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
            ), text


@settings(deadline=None, database=None, max_examples=300)
@given(st.sampled_from([12, 13]), st.lists(st.integers(1, 12), min_size=1, max_size=8))
def test_lower_bound_never_exceeds_optimum(capacity, lengths):
    bin_count = len(set(best_fit(sorted(lengths, reverse=True), capacity)))
    bound = lower_bound(lengths, capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= min_bin_count(lengths, capacity)
        <= bin_count
    )


def test_lower_bound_exceeds_volume_bound_and_best_fit_picks_fullest_bin():
    assert lower_bound([34] * 10, 100) == 5
    assert lower_bound([60] * 4 + [45] * 4, 100) == 6
    assert best_fit([7, 5, 4, 1], 10) == [0, 1, 1, 1]


def test_packing_round_trips_edge_case_rows(spark, tokenizer_file, ids_of):
    rows = [(n, prose(1 + n % 17, n)) for n in range(150)]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, " a" * 63),
        (203, prose(20_000, 0)),
    ]
    packing = pack_documents(
        documents(spark, rows + rows[:1]), tokenizer_file, 2, 64, 20
    )
    pieces = packing.pieces.collect()
    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in packing.sequences().collect()
    }
    assert assert_contiguous_packing(pieces, 64) == len(sequences)
    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.piece == 0 or (piece.length, piece.start) == (
            64,
            len(restored[piece.doc_id]),
        )
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored == {n: ids_of(text) * (2 if n == 0 else 1) for n, text in rows}


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(
    spark, tokenizer_file
):
    rng = random.Random(2)
    docs_df = documents(spark, [(n, " a" * rng.randrange(19, 50)) for n in range(600)])
    before, after = (
        pack_documents(
            docs_df, tokenizer_file, 2, 100, 30, exchanges
        ).certificates.collect()
        for exchanges in (0, 3)
    )
    assert any(row.sequences > row.lower_bound for row in before)
    assert sum(row.sequences for row in after) < sum(row.sequences for row in before)
    assert all(row.sequences >= row.lower_bound for row in after)


def test_empty_input_produces_no_pieces(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file, 2).pieces.count() == 0


def test_sample_corpus_packing_is_near_optimal(spark, medium_folder, ids_of):
    expected = []
    for doc_id, text in read_table_rows(medium_folder, "documents", "doc_id", "text"):
        ids = np.array(ids_of(text), "<u4")
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    pieces = packed_pieces(spark, medium_folder).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert assert_contiguous_packing(pieces, 1024) <= 1.005 * lower_bound(
        [row[3] for row in expected], 1024
    )
