"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tardygrade.llm import sanitisation
from tardygrade.llm.personal_data import find_entities
from tardygrade.llm.queries import personal_data_spans
from tardygrade.llm.sanitisation import DisclosurePolicy, sanitise
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, read_table_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(pii_type, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if pii_type == "card":
        doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        return 12 <= len(digits) <= 19 and (doubled_sum + sum(digits[::-2])) % 10 == 0
    if pii_type == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return pii_type == "email" or 9 <= len(digits) <= 15


def find_reference_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(pii_type, match[0])
    ]


def sanitise_texts(spark, texts, policy=DisclosurePolicy()):
    rows = sanitise(documents(spark, list(enumerate(texts))), policy).collect()
    return [row.text for row in sorted(rows, key=lambda row: row.document.doc_id)]


def test_linear_time_detection_matches_reference_regexes():
    fragments = [*"@@..a-+ (é_", "b.c", "1", "0255", "256", "1.2.3"]
    fragments += ["+1 555 0100", "4111 1111 1111 1111"]
    rng, seen_types = random.Random(1), set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        expected = find_reference_pii_spans(text)
        assert find_entities(text) == expected, text
        seen_types.update(span[0] for span in expected)
    assert seen_types == set(PII_PATTERNS)


def test_quasi_identifiers_are_generalised_or_removed(spark):
    pii_texts = [
        f"Note {n}: the Harbourmaster of Zyxtown is kim@mail.example" for n in "abc"
    ]
    distant_term_text = "kim@mail.example" + " the" * 40 + " zyxtown"
    clean_texts = [f"Note {n}: the harvest of this is late" for n in range(96)]
    assert sanitise_texts(spark, [*pii_texts, distant_term_text, *clean_texts]) == [
        *(f"Note {n}: the Har* of [REMOVED] is [EMAIL]" for n in "abc"),
        "[EMAIL]" + " the" * 40 + " [REMOVED]",
        *clean_texts,
    ]


def test_quasi_identifier_is_redacted_regardless_of_distance_from_entity(spark):
    body = " the" * 40
    pii_texts = [f"Zyxmann {n}{body} kim@mail.example" for n in range(10)]
    clean_texts = [f"{n}{body}" for n in range(90)]
    expected = [f"[REMOVED] {n}{body} [EMAIL]" for n in range(10)]
    assert sanitise_texts(spark, pii_texts + clean_texts) == expected + clean_texts


def test_name_inside_email_address_counts_as_cooccurrence(spark):
    pii_texts = [
        f"{subject} is kim@mail.example" for subject in ("Kim", "it", "this", "that")
    ]
    clean_texts = ["it is this or that"] * 60
    expected = [
        f"{subject} is [EMAIL]" for subject in ("[REMOVED]", "it", "this", "that")
    ]
    assert sanitise_texts(spark, pii_texts + clean_texts) == expected + clean_texts


def test_redacts_all_names_in_long_address_list(spark):
    address_list = " ".join(f"Zyx{n} at box{n}@mail.example" for n in range(10_000))
    clean_texts = ["at home"] * 20
    expected = " ".join(["[REMOVED] at [EMAIL]"] * 10_000)
    assert sanitise_texts(spark, [address_list, *clean_texts]) == [
        expected,
        *clean_texts,
    ]


@pytest.mark.parametrize("threshold, broadcast_terms", [(0.9, 1), (0.7, 400)])
def test_matches_brute_force_pair_scoring(
    spark, monkeypatch, threshold, broadcast_terms
):
    monkeypatch.setattr(sanitisation, "_BROADCAST_TERMS", broadcast_terms)
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdef", k=rng.randrange(2, 6))) for _ in range(500)]
    addresses = [f"box{n}@mail.example" for n in range(40)]

    def sample_zipf(items, count):
        return rng.choices(
            items, [1 / (rank + 1) for rank in range(len(items))], k=count
        )

    texts = [
        " ".join(sample_zipf(words, 60) + sample_zipf(addresses, rng.randrange(3)))
        for _ in range(150)
    ]
    texts += texts[:20]
    terms_by_text = {text: set(re.findall(r"\w+", text)) for text in texts}
    for terms in terms_by_text.values():
        terms.update([term[:3] + "*" for term in terms if len(term) > 3])
    doc_freq = Counter(term for text in texts for term in terms_by_text[text])
    texts_by_entity = {
        entity: [text for text in texts if entity in text.split()]
        for entity in addresses
    }

    def discloses(term, entity):
        cooccurrences = [
            text for text in texts_by_entity[entity] if term in terms_by_text[text]
        ]
        if len(set(cooccurrences)) < min(3, len(set(texts_by_entity[entity]))):
            return False
        information_content = math.log(len(texts) / len(texts_by_entity[entity]))
        return (
            math.log(len(cooccurrences) / doc_freq[term]) / information_content + 1
            >= threshold
        )

    def redact_word(word, text):
        if word in texts_by_entity:
            return "[EMAIL]"
        disclosed = [
            entity
            for entity in texts_by_entity.keys() & text.split()
            if discloses(word, entity)
        ]
        if any(
            len(word) <= 3 or discloses(word[:3] + "*", entity) for entity in disclosed
        ):
            return "[REMOVED]"
        return word[:3] + "*" if disclosed else word

    expected = [
        " ".join(redact_word(word, text) for word in text.split()) for text in texts
    ]
    assert all(marker in "".join(expected) for marker in ("*", "[REMOVED]"))
    assert (
        sanitise_texts(spark, texts, DisclosurePolicy(threshold=threshold)) == expected
    )


def test_threshold_is_fraction_of_information_content(spark):
    # The entity occurs in 4 of 64 documents (4 bits) and in half of those containing the term,
    # so the term discloses 3 bits.
    texts = [f"Blue Fever rash {n}" for n in range(4)] + ["a rash"] * 4 + ["fine"] * 56
    for threshold, expected in ((0.74, "[REMOVED]"), (0.76, "rash")):
        policy = DisclosurePolicy(threshold=threshold, protected=("blue fever",))
        result = sanitise_texts(spark, texts, policy)
        assert result == [f"[PROTECTED] {expected} {n}" for n in range(4)] + texts[4:]


def test_rare_entity_quasi_identifiers_are_redacted_throughout_document(spark):
    duplicate_texts = [
        "Qwertyville is far, so write to Harbourmaster at kim@mail.example now"
    ] * 5
    distinct_texts = [
        f"ask Zyxtown {word} lee@mail.example" for word in ("gladly", "meekly")
    ]
    clean_texts = [
        f"{n}: it is far to the harvest, so write or ask at once now" for n in range(93)
    ]
    texts = [*duplicate_texts, *distinct_texts, *clean_texts]
    assert sanitise_texts(spark, texts) == [
        *["[REMOVED] is far, so write to Har* at [EMAIL] now"] * 5,
        *(f"ask [REMOVED] {word} [EMAIL]" for word in ("gladly", "meekly")),
        *clean_texts,
    ]
    masked = [re.sub(PII_PATTERNS["email"], "[EMAIL]", text) for text in texts]
    assert sanitise_texts(spark, texts, DisclosurePolicy(weigh_rare=False)) == masked


def test_sanitises_edge_case_rows(spark):
    long_text = "a" * 300_000 + " " + "1" * 300_000 + " é😀 "
    cases = [
        *[("copied x@y.example", "[REMOVED] [EMAIL]")] * 5,
        (None, None),
        ("", ""),
        (long_text, long_text),
        (long_text + "+1 (555) 010-0199", long_text + "[PHONE]"),
        ("192.0.2.1 4111 1111 1111 1111", "[IP] [EXPOSED]"),
        ("192.0.2.1@y.example!", "[EMAIL]!"),
    ]
    rows = sanitise(documents(spark, [(None, text) for text, _ in cases])).collect()
    assert_same_rows([(row.document.text, row.text) for row in rows], cases)
    assert sanitise(documents(spark, [])).count() == 0


def test_pii_report_matches_reference_on_sample_corpus(spark, medium_folder):
    rows = {
        row.doc_id: row for row in personal_data_spans(spark, medium_folder).collect()
    }
    assert any("generalised:" in row.spans for row in rows.values())
    for doc_id, text in read_table_rows(medium_folder, "documents", "doc_id", "text"):
        spans = sorted(find_reference_pii_spans(text), key=lambda span: span[1])
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in PII_PATTERNS
        )
        row = rows.pop(doc_id)
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(span_strings).encode()).hexdigest(),
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
    assert not rows
