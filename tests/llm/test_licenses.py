"""Tests for licence notice matching against a reference edit distance. Typos are intentional."""

import random

import pytest

from tardygrade.llm.licenses import LICENSE_NAMES, Notice, NoticeFinder, scan_licenses
from tardygrade.llm.queries import license_notices
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, read_table_rows, tokenize


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_seed_filter_keeps_all_matches_within_max_edits():
    rng = random.Random(5)
    notice = Notice("gpl", "gnu general public license", 3)
    finder = NoticeFinder([notice])
    for _ in range(300):
        chars = list(notice.phrase)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "e", " ", "é"])
        text = rng.choice(["", "a "]) + "".join(chars) + rng.choice(["", " b"])
        terms = tokenize(text)
        ngrams = (" ".join(terms[i:j]) for j in range(len(terms) + 1) for i in range(j))
        min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        actual = [match[5] for match in finder.scan(text.encode())[1]]
        assert actual == ([min_distance] if min_distance <= 3 else []), text


def test_match_offsets_refer_to_original_text(spark):
    text = "É😀 -- Apache  Licence!\nCC-BY-SA, cc by; acc by, commit license, All Rights Reservd."
    [row] = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [(text[m.start : m.end], m.label, m.word, m.edits) for m in row.matches] == [
        ("Apache  Licence", "apache", 1, 1),
        ("CC-BY", "cc-by", 3, 0),
        ("CC-BY-SA", "cc-by-sa", 3, 0),
        ("cc by", "cc-by", 6, 0),
        ("All Rights Reservd", "all-rights-reserved", 12, 1),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (None, "cc by"),
        (3, "x " * 300_000 + "cc by"),
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    expected = [(1, 0, 0), (2, 0, 0), (None, 2, 1), (None, 2, 1), (3, 300_002, 1)]
    assert_same_rows(
        [(row.doc_id, row.n_words, len(row.matches)) for row in actual], expected
    )
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="fewer edits"):
        scan_licenses(documents(spark, []), [Notice("any", "cc", 2)])


def test_finds_exact_license_names_in_sample_corpus(spark, medium_folder):
    expected = []
    for doc_id, text in read_table_rows(medium_folder, "documents", "doc_id", "text"):
        terms, labels_by_position = tokenize(text), {}
        for notice in LICENSE_NAMES:
            phrase = notice.phrase.split()
            positions = (
                pos
                for pos in range(len(terms))
                if terms[pos : pos + len(phrase)] == phrase
            )
            labels_by_position |= dict.fromkeys(positions, notice.label)
        bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        labels = ",".join(sorted(set(labels_by_position.values())))
        expected.append((doc_id, len(terms), len(labels_by_position), *bounds, labels))
    rows = license_notices(spark, medium_folder).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in rows
    )
