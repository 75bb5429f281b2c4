"""Tests for the positional index against a brute-force n-gram scan."""

import hashlib
import random
from collections import defaultdict

import pytest

from tardygrade.llm.decontamination import PositionalIndex, find_contamination
from tardygrade.llm.queries import benchmark_overlap
from tardygrade.llm.tasks import BROADCAST_ROWS_SETTING
from tests.helpers import assert_same_rows, settings
from tests.llm.corpora import documents, read_table_rows, tokenize, words

ITEM_SCHEMA = "item_id bigint, text string"


def find_contamination_brute_force(docs, items, width):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        terms = tokenize(text)
        for start in range(max(len(terms) - width + 1, 1) if terms else 0):
            item_ids_by_ngram[tuple(terms[start : start + width])].add(item_id)
    for doc_id, text in docs:
        terms = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(terms) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(terms[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(terms), len(matched_positions), sorted(
            matched_ids - {None}
        ), bool(matched_positions)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_contamination_matches_brute_force(spark, broadcast_rows):
    rng = random.Random(3)

    def make_text(word_limit):
        vocabulary = ["a", "A", "b,", "É", "é", "Aé", "aé", "7", "c_\n"]
        return " ".join(rng.choices(vocabulary, k=rng.randrange(word_limit)))

    items = [(n, f"{make_text(9)} a b") for n in range(12)]
    items += [items[0], (20, None), (21, "?!"), (22, "Solo"), (None, "no id here")]
    docs = [(n, make_text(40)) for n in range(60)]
    docs += [
        (70, None),
        (71, ""),
        (72, "no ID, here"),
        (73, "a " * 3000 + "z " * 90_000 + "solo"),
    ]
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        docs_df = documents(spark, [*docs, docs[0], (None, "solo")])
        report_df = find_contamination(
            docs_df, spark.createDataFrame(items, ITEM_SCHEMA), width=4
        )
    expected = [
        *find_contamination_brute_force(docs, items, 4),
        (None, 1, 0, [], False),
    ]
    assert_same_rows(report_df.drop("near_item_ids").collect(), expected)


def test_full_index_finds_proximity_matches(spark):
    phrase = words(6, 1)
    variants = [
        phrase,
        [*phrase[:3], "inserted", *phrase[3:]],
        [*phrase[:3], "two", "inserted", *phrase[3:]],
        phrase[::-1],
    ]
    index = PositionalIndex.build(
        documents(spark, list(enumerate(map(" ".join, variants))))
    )
    phrases_df = spark.createDataFrame(
        [(9, phrase)], "phrase_id bigint, terms array<string>"
    )
    assert dict(index.search(phrases_df, 1).select("doc_id", "exact").collect()) == {
        0: True,
        1: False,
    }


def test_handles_empty_inputs(spark):
    no_items_df, one_item_df = (
        spark.createDataFrame(items, ITEM_SCHEMA) for items in ([], [(1, "x")])
    )
    assert find_contamination(documents(spark, []), one_item_df).count() == 0
    report_df = find_contamination(documents(spark, [(1, "x y")]), no_items_df)
    assert report_df.collect() == [(1, 2, 0, [], [], False)]


def test_sample_corpus_report_matches_brute_force(spark, medium_folder):
    docs = read_table_rows(medium_folder, "documents", "doc_id", "text")
    items = read_table_rows(medium_folder, "benchmark", "item_id", "text")
    expected = [
        (
            *row,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            contaminated,
        )
        for *row, ids, contaminated in find_contamination_brute_force(docs, items, 10)
    ]
    report_df = benchmark_overlap(spark, medium_folder).drop("n_near_items")
    assert_same_rows(report_df.collect(), expected)
    assert any(row[-1] for row in expected)
