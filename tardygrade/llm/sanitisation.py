"""Redact personal data and the terms that could disclose it from documents.

Protected entities are detected by pattern matching. Masking them is not enough when other terms
co-occur with an entity often enough to identify it. As in C-sanitisation (Sánchez and Batet, 2016),
a term ``t`` discloses the fraction ``PMI(c; t) / IC(c)`` of the information in an entity ``c``, with
all probabilities estimated from document frequencies over the whole corpus. A term that reaches the
disclosure threshold is generalised to a prefix, or removed if the prefix also reaches it.

Co-occurrence is counted per text, regardless of the distance between term and entity. Out of ``N``
documents, a term can co-occur in at most the ``n`` that contain the entity, so it cannot reach the
threshold if its document frequency exceeds ``n * (N / n) ** (1 - threshold)``. Terms above this
upper bound (the ``ceiling`` column) are never paired with the entity.

Documents without an entity contribute to the counts, but are never shuffled or modified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnull,
    least,
    length,
    lit,
    log,
    sha2,
    struct,
    substring,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tardygrade.llm.personal_data import (
    KINDS,
    Span,
    mask_spans,
    normalize_entity,
    find_entities,
)
from tardygrade.llm.sieve import filter_possible_matches
from tardygrade.llm.tasks import Rows, map_rows, materialize, python_column
from tardygrade.llm.words import TERM, spaced_terms, utf8

GENERALISED = "generalised"
REMOVED = "removed"
EXPOSED = "exposed"

_SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_ORDER = (*KINDS, EXPOSED, GENERALISED, REMOVED)
_COUNTED_AT_ONCE = 400_000
_BROADCAST_TERMS = 200_000
_ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for which entities are protected and when a term is considered to disclose one.

    Attributes:
        threshold: Minimum fraction of an entity's information a term must disclose to be redacted.
        min_texts: Minimum number of distinct texts in which the term and entity must co-occur.
            Duplicate texts do not count as additional evidence.
        weigh_rare: Whether to also score terms for an entity in fewer than ``min_texts`` texts,
            requiring co-occurrence in all of them. If false, such an entity is only masked.
        stem_letters: Length of the prefix kept when a term is generalised.
        protected: Words or phrases to protect besides the patterns, such as names or diagnoses.
    """

    threshold: float = 0.9
    min_texts: int = 3
    weigh_rare: bool = True
    stem_letters: int = 3
    protected: tuple[str, ...] = ()

    def with_stems(self, words: Iterable[str]) -> set[str]:
        """Return the distinct terms plus the stem of each term longer than ``stem_letters``."""
        terms, stem_length = set(words), self.stem_letters
        terms.discard("")
        terms.update(
            [
                stem + "*"
                for stem in {
                    word[:stem_length] for word in terms if len(word) > stem_length
                }
            ]
        )
        return terms


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Sanitise the full text of each row in ``docs``. Only the text column is required.

    Returns one row per input row: document (the input row as a struct, to avoid column name
    collisions), text (sanitised) and spans (kind, start, end in code points of the input), ordered
    by start. A span's kind is one of those in ``personal_data``, ``generalised``, ``removed``, or
    ``exposed`` (an entity that matches a pattern only after adjacent entities are masked).

    Null text stays null and has no spans. Ids are ignored. Duplicate rows get identical results and
    count towards the probabilities, but not towards ``min_texts``.
    """

    def has_entity(text: bytes) -> bool:
        return bool(find_entities(_decode_text(text), policy.protected))

    def redact(text: bytes, term_actions: list[dict] | None) -> tuple[str, list[Span]]:
        actions = {entry["term"]: entry["action"] for entry in term_actions or ()}
        return _redact_text(_decode_text(text), actions, policy)

    wrapped_docs = docs.select(struct("*").alias("document"))
    text = utf8("document.text")
    contains_entity = python_column(has_entity, "boolean", text)
    entity_docs = wrapped_docs.filter(contains_entity).withColumn(
        "key", unhex(sha2(text, 256))
    )
    entity_docs = materialize(entity_docs, "entity-carriers")

    texts = entity_docs.groupBy("key", text.alias("text")).agg(
        count("*").alias("copies")
    )
    mentions = materialize(_extract_mentions(texts, policy), "mentions")
    mention_stats = materialize(
        _with_entity_statistics(mentions, docs.count(), policy), "weighed-mentions"
    )
    term_counts = materialize(_document_frequencies(docs, policy), "term-counts")
    candidates = materialize(
        _find_candidate_terms(texts, mention_stats, term_counts, policy),
        "candidate-terms",
    )
    revealing_terms = materialize(
        _find_revealing_terms(candidates, mention_stats, policy), "revealing-terms"
    )
    actions_by_text = materialize(
        _collect_term_actions(candidates, mention_stats, revealing_terms),
        "term-verdicts",
    )

    result = python_column(
        redact, f"struct<text: string, spans: {_SPANS}>", text, "verdicts"
    )
    redacted_docs = entity_docs.join(actions_by_text, "key", "left").select(
        "document", result.alias("result")
    )
    unchanged_docs = wrapped_docs.filter(~contains_entity).select(
        "document", col("document.text").cast("string"), array().cast(_SPANS)
    )
    return redacted_docs.select("document", "result.text", "result.spans").union(
        unchanged_docs
    )


def _decode_text(text: bytes) -> str:
    return text.decode(errors="replace")


def _terms_outside_spans(
    text: str, spans: list[Span]
) -> Iterator[tuple[str, int, int]]:
    """Yield (term, start, end) for each term outside ``spans``."""
    normalized = _decode_text(spaced_terms(mask_spans(text, spans).encode()))
    return ((match[0], *match.span()) for match in TERM.finditer(normalized))


def _distinct_terms(text: bytes, policy: DisclosurePolicy) -> set[str]:
    """Return a text's distinct terms and stems, used for both co-occurrence and corpus counts."""
    return policy.with_stems(_decode_text(spaced_terms(text)).split(" "))


def _extract_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one row (key, copies, entity) per distinct text and entity."""

    def extract_entities(rows: Rows) -> Rows:
        for key, raw_text, doc_count in rows:
            text = _decode_text(raw_text)
            spans = find_entities(text, policy.protected)
            for entity in {
                normalize_entity(kind, text[start:end]) for kind, start, end in spans
            }:
                yield key, doc_count, entity

    return map_rows(texts, extract_entities, "key binary, copies bigint, entity string")


def _with_entity_statistics(
    mentions: DataFrame, total_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Add each entity's information content, frequency ceiling and minimum co-occurrence count.

    Entities that occur in the same texts have the same revealing terms, so only one representative
    is kept. The terms in an address list are thus paired with one entity instead of every address.
    """
    checksums = (bit_xor(xxhash64(lit(seed), "key")) for seed in range(3))
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        least(count("*"), lit(policy.min_texts)).alias("needed"),
        array(*checksums).alias("texts_hash"),
    )
    if not policy.weigh_rare:
        entities = entities.filter(col("needed") >= policy.min_texts)

    inverse_frequency = total_docs / col("with_entity")
    ceiling = (
        col("with_entity")
        * inverse_frequency ** (1 - policy.threshold)
        * _ROUNDING_MARGIN
    )
    representatives = (
        entities.groupBy("texts_hash", "with_entity", "needed")
        .agg(F.min("entity").alias("entity"))
        .select(
            "entity",
            "needed",
            log(inverse_frequency).alias("information"),
            ceiling.alias("ceiling"),
        )
    )
    return mentions.join(materialize(representatives, "entity-counts"), "entity")


def _document_frequencies(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Compute the document frequency of each term and stem."""

    def count_terms(rows: Rows) -> Rows:
        counts: Counter[str] = Counter()
        for (text,) in rows:
            counts.update(_distinct_terms(text, policy))
            if len(counts) >= _COUNTED_AT_ONCE:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    partial_counts = map_rows(
        docs.select(utf8()), count_terms, "term string, documents bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _find_candidate_terms(
    texts: DataFrame,
    mention_stats: DataFrame,
    term_counts: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return (key, term, with_term) for terms within the ceiling of any entity in their text."""

    def list_terms(rows: Rows) -> Rows:
        for key, text, ceiling in rows:
            yield key, ceiling, list(_distinct_terms(text, policy))

    ceilings = mention_stats.groupBy("key").agg(F.max("ceiling").alias("ceiling"))
    texts_with_ceiling = texts.join(ceilings, "key").select("key", "text", "ceiling")
    term_arrays = map_rows(
        texts_with_ceiling,
        list_terms,
        "key binary, ceiling double, terms array<string>",
    )
    text_terms = term_arrays.select("key", "ceiling", explode("terms").alias("term"))

    # A few common terms account for most rows, so broadcast their counts and shuffle only the rest.
    total_postings = term_counts.agg(F.sum("with_term")).first()[0] or 0
    common_terms = term_counts.filter(
        col("with_term") > total_postings / _BROADCAST_TERMS
    )
    is_uncommon = isnull("with_term")
    within_ceiling = col("with_term") <= col("ceiling")
    text_terms = text_terms.join(broadcast(common_terms), "term", "left").filter(
        is_uncommon | within_ceiling
    )
    text_terms = materialize(text_terms, "held-terms")
    uncommon_terms = (
        text_terms.filter(is_uncommon).drop("with_term").join(term_counts, "term")
    )
    return (
        text_terms.unionByName(uncommon_terms)
        .filter(within_ceiling)
        .select("key", "term", "with_term")
    )


def _entity_term_cooccurrences(
    candidates: DataFrame, mention_stats: DataFrame
) -> DataFrame:
    """Return one row per distinct text, entity and term that could disclose that entity."""
    within_bounds = col("with_term").between(col("needed"), col("ceiling"))
    return candidates.join(mention_stats, "key").filter(within_bounds)


def _find_revealing_terms(
    candidates: DataFrame, mention_stats: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return (entity, term, action) for each pair that reaches the disclosure threshold."""
    pair_counts = (
        _entity_term_cooccurrences(candidates, mention_stats)
        .groupBy("entity", "information", "needed", "term", "with_term")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("texts"))
        .filter("texts >= needed")
    )

    information = col("information")
    mutual_information = log(col("with_both") / col("with_term")) + information
    risky_terms = pair_counts.filter(
        try_divide(mutual_information, information) >= policy.threshold
    )
    risky_terms = materialize(risky_terms.select("entity", "term"), "risky-terms")

    term = col("term")
    stem = concat(substring(term, 1, policy.stem_letters), lit("*"))
    risky_stems = risky_terms.select(
        "entity", term.alias("stem"), lit(True).alias("stem_is_risky")
    )
    can_generalise = isnull("stem_is_risky") & (length(term) > policy.stem_letters)
    action = when(can_generalise, GENERALISED).otherwise(REMOVED)
    return (
        risky_terms.filter(~term.endswith("*"))
        .withColumn("stem", stem)
        .join(risky_stems, ["entity", "stem"], "left")
        .select("entity", "term", action.alias("action"))
    )


def _collect_term_actions(
    candidates: DataFrame, mention_stats: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    """Collect each text's revealing terms, regardless of position, with their strictest action."""
    strictest_action = when(bool_or(col("action") == REMOVED), REMOVED).otherwise(
        GENERALISED
    )
    return (
        _entity_term_cooccurrences(
            filter_possible_matches(candidates, revealing_terms, "term"), mention_stats
        )
        .join(revealing_terms, ["entity", "term"])
        .groupBy("key", "term")
        .agg(strictest_action.alias("action"))
        .groupBy("key")
        .agg(collect_list(struct("term", "action")).alias("verdicts"))
    )


def _redact_text(
    text: str, actions: dict[str, str], policy: DisclosurePolicy
) -> tuple[str, list]:
    spans = find_entities(text, policy.protected)
    spans += [
        (EXPOSED, start, end)
        for _, start, end in find_entities(mask_spans(text, spans))
    ]
    if actions:
        terms = _terms_outside_spans(text, spans)
        spans += [
            (actions[term], start, end) for term, start, end in terms if term in actions
        ]
    spans.sort(key=lambda span: (span[1], _SPAN_ORDER.index(span[0])))

    parts, cursor = [], 0
    for kind, start, end in spans:
        if end > cursor:
            stem = text[start : start + policy.stem_letters] + "*"
            parts += [
                text[cursor:start],
                stem if kind == GENERALISED else f"[{kind.upper()}]",
            ]
            cursor = end
    return "".join(parts) + text[cursor:], spans
