"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from tardygrade.llm.queries import repeated_passages
from tardygrade.llm.queries_sql import REPEATED_PASSAGES
from tardygrade.llm.substrings import find_repeats, remove_repeats
from tests.helpers import assert_matches_sql, assert_same_rows, settings
from tests.llm.corpora import documents, read_table_rows, words


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_brute_force(rows, width):
    def iter_windows(doc_id, tokens):
        starts = range(len(tokens) - width + 1 if doc_id is not None else 0)
        return ((start, tuple(tokens[start : start + width])) for start in starts)

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, window in iter_windows(doc_id, split(text)):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        tokens, removed = split(text), set()
        for start, window in iter_windows(doc_id, tokens):
            removed.update(
                range(start, start + width) if min_doc_ids[window] < doc_id else ()
            )
        yield doc_id, len(tokens), len(removed), [
            w for i, w in enumerate(tokens) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, width, words_per_task):
    result = remove_repeats(documents(spark, rows), width, words_per_task).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in result
    ]
    assert_same_rows(actual, list(deduplicate_brute_force(rows, width)))


@pytest.mark.parametrize("width", [1, 7, 12])
def test_deduplicates_overlapping_repeats_with_two_word_vocabulary(spark, width):
    rng = random.Random(width)

    def generate_text():
        return "".join(rng.choices(["a ", "a\n", "b é\t "], k=rng.randrange(60)))

    rows = [(rng.randrange(-40, 40), generate_text()) for _ in range(70)]
    rows += [
        rows[0],
        (None, rows[1][1]),
        (90, None),
        (91, ""),
        (92, "a " * 90),
        (93, "a " * 50),
    ]
    assert_matches_brute_force(spark, rows, width, words_per_task=100)


def test_deduplicates_long_documents_and_frequent_passages(spark):
    long_doc, passage = words(30_000, 0), words(60, 1)
    edited_doc = [
        "changed" if i % 997 == 0 else word for i, word in enumerate(long_doc)
    ]
    texts = [
        long_doc,
        edited_doc,
        long_doc,
        long_doc[5000:5049],
        long_doc[5000:5050],
        words(70, 2) * 2,
    ]
    texts += [
        words(n, 10 + n) + passage[n % 13 :] + words(5, 500 + n) for n in range(100)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_brute_force(
            spark, list(enumerate(map(" ".join, texts))), 50, 1000
        )


def test_finds_all_occurrences_and_preserves_whitespace(spark):
    docs_df = documents(spark, [(1, "x a b c"), (2, " keep\n\na b  c\nthis a b c")])
    spans_df = find_repeats(docs_df, width=3).select(
        "doc_id", "start", "end", "first_doc_id"
    )
    assert sorted(spans_df.collect()) == [(1, 1, 4, 1), (2, 1, 4, 1), (2, 5, 8, 1)]
    assert (
        remove_repeats(docs_df, width=3).filter("doc_id = 2").first().text
        == " keep\n\nthis "
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_sample_corpus_report_matches_brute_force_and_sql(spark, medium_folder):
    rows = read_table_rows(medium_folder, "documents", "doc_id", "text")
    expected = [
        (*counts, hashlib.sha256(" ".join(retained_tokens).encode()).hexdigest())
        for *counts, retained_tokens in deduplicate_brute_force(rows, 50)
    ]
    report_df = repeated_passages(spark, medium_folder)
    assert_same_rows(report_df.collect(), expected)
    assert_matches_sql(report_df, medium_folder, REPEATED_PASSAGES)
