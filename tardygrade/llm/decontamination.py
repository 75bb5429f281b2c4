"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is a table of postings. Phrase search begins with the rarest term: subtracting the term's
offset from each of its positions gives the candidate starts, which are then intersected with the
postings of the other terms. The join key includes (document, position), so frequent terms and
widely duplicated passages do not cause skew. Each step prefilters the posting lists it needs, so
unrelated lists are not shuffled even for a large benchmark. No Python runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tardygrade.llm.sieve import filter_possible_matches, bloom_anti_join
from tardygrade.llm.tasks import broadcast_if_small, can_broadcast, materialize
from tardygrade.llm.words import fold_case, raw_terms

WINDOW_WORDS = 10

# Sentinel term after a document's last word. Its posting records the document and its length.
_END = ""


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of materialized postings: term, doc_id and word position."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> PositionalIndex:
        """Index the full text of ``docs`` (doc_id, text).

        Args:
            vocabulary: A DataFrame whose term column contains all terms that will be searched
                for. If omitted, every word is indexed, so the index works for any later
                benchmark. A vocabulary too large to broadcast is ignored, since it would filter
                out few postings anyway.
        """
        postings = _build_postings(docs)
        if vocabulary is not None:
            sentinel = docs.sparkSession.range(1).select(lit(_END).alias("term"))
            indexed_terms = vocabulary.select("term").union(sentinel).distinct()
            if can_broadcast(docs.sparkSession, indexed_terms.count()):
                postings = postings.join(broadcast(indexed_terms), "term", "semi")
        return cls(materialize(postings, "postings"))

    @classmethod
    def store(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Write a full index of ``docs`` to the new directory ``path`` for reuse with ``open``."""
        _build_postings(docs).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an index written by ``store``."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return doc_id and n_words for every indexed document."""
        sentinels = self.postings.filter(col("term") == _END)
        return sentinels.groupBy("doc_id").agg(
            F.max("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find ``phrases`` (phrase_id, terms); return phrase_id, doc_id, start, length and exact.

        In an exact match, the terms appear consecutively from ``start``. In a proximity match,
        each is within ``slop`` words of its expected position relative to the rarest term.
        """
        ranked_terms = materialize(self._rank_terms(phrases), "ranked-terms")
        n_terms = ranked_terms.count()
        rarest = ranked_terms.filter(col("rank") == 0)
        anchor_postings = filter_possible_matches(self.postings, rarest, "term")
        starts = anchor_postings.join(
            broadcast_if_small(rarest, n_terms), "term"
        ).select(
            "phrase_id", "doc_id", (col("position") - col("offset")).alias("start")
        )

        # The second rarest term prunes most false positives and still has a short posting list.
        second_rarest = ranked_terms.filter(
            col("rank") == least(lit(1), col("length") - 1)
        )
        candidates = _build_probes(
            starts, broadcast_if_small(second_rarest, n_terms), slop
        ).join(
            filter_possible_matches(self.postings, second_rarest, "term"),
            ["doc_id", "position", "term"],
            "semi",
        )
        candidates = materialize(
            candidates.select(*starts.columns).distinct(), "likely-starts"
        )

        # The other terms have long posting lists, so restrict them to the candidate documents.
        matched_postings = _build_probes(
            candidates, broadcast_if_small(ranked_terms, n_terms), slop
        ).join(
            filter_possible_matches(self.postings, candidates, "doc_id"),
            ["doc_id", "position", "term"],
        )
        match_counts = matched_postings.groupBy(
            "phrase_id", "doc_id", "start", "length"
        ).agg(
            size(collect_set("offset")).alias("terms"),
            size(collect_set("position")).alias("places"),
            size(collect_set(when(col("shift") == 0, col("offset")))).alias("in_place"),
        )
        length = col("length")
        return match_counts.filter(
            (col("terms") == length) & (col("places") >= length)
        ).select(
            "phrase_id",
            "doc_id",
            "start",
            "length",
            (col("in_place") == length).alias("exact"),
        )

    def _rank_terms(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, ranked by corpus frequency (0 is the rarest)."""
        frequencies = self.postings.groupBy("term").agg(count("*").alias("frequency"))
        phrase_terms = phrases.select(
            "phrase_id", posexplode("terms").alias("offset", "term")
        )
        terms_by_frequency = sort_array(
            collect_list(struct("frequency", "offset", "term"))
        )
        return (
            phrase_terms.join(
                materialize(frequencies, "term-frequencies"), "term", "left"
            )
            .groupBy("phrase_id")
            .agg(terms_by_frequency.alias("terms"))
            .select(
                "*",
                size("terms").alias("length"),
                posexplode("terms").alias("rank", "it"),
            )
            .select("phrase_id", "length", "rank", "it.offset", "it.term")
        )


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Split ``benchmark`` (item_id, text) into distinct word n-grams (phrase_id, terms, item_id).

    An item shorter than ``width`` words yields one window, and an item with no words yields none.
    """
    words = transform(raw_terms(col("text")), fold_case)
    items = benchmark.select("item_id", words.alias("words")).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    windows = items.select("item_id", "words", explode(starts).alias("start")).select(
        "item_id", F.slice("words", "start", width).alias("terms")
    )
    return windows.distinct().select(
        xxhash64("terms").alias("phrase_id"), "terms", "item_id"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 1
) -> DataFrame:
    """Report the overlap with ``benchmark`` for each document in ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_hit (words covered by an exact window match), item_ids (items with
    an exact match), near_item_ids (items matched only within ``slop``) and contaminated
    (n_hit > 0).

    Null text is treated as empty. Rows with the same doc_id have their postings merged into one
    document, so duplicate rows do not affect the result. Rows with a null doc_id cannot be matched
    and are reported as one uncontaminated row. An item with a null id produces hits but is not
    listed. Other columns are ignored.
    """
    windows = materialize(benchmark_windows(benchmark, width), "benchmark-windows")
    index = PositionalIndex.build(docs, windows.select(explode("terms").alias("term")))
    return _build_report(index, windows, slop)


def search_benchmark(
    index: PositionalIndex,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = 1,
) -> DataFrame:
    """Build the ``find_contamination`` report from a full index, without reading the documents."""
    windows = materialize(benchmark_windows(benchmark, width), "benchmark-windows")
    return _build_report(index, windows, slop)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    report = find_contamination(docs, benchmark, width, slop=0)
    contaminated_ids = materialize(
        report.filter("contaminated").select("doc_id"), "contaminated"
    )
    return bloom_anti_join(docs, contaminated_ids, "doc_id")


def _build_postings(docs: DataFrame) -> DataFrame:
    words = concat(raw_terms(col("text")), array(lit(_END)))
    word_positions = docs.select(
        "doc_id", posexplode_outer(words).alias("position", "word")
    )
    return word_positions.select(
        fold_case(col("word")).alias("term"), "doc_id", "position"
    )


def _build_report(index: PositionalIndex, windows: DataFrame, slop: int) -> DataFrame:
    phrases = windows.select("phrase_id", "terms").distinct()
    matches = materialize(index.search(phrases, slop), "phrase-matches")

    covered_positions = explode(sequence("start", col("start") + col("length") - 1))
    hit_counts = (
        matches.filter("exact")
        .select("doc_id", covered_positions.alias("position"))
        .groupBy("doc_id")
        .agg(count_distinct("position").alias("n_hit"))
    )
    matched_items = (
        matches.join(windows.select("phrase_id", "item_id"), "phrase_id")
        .groupBy("doc_id")
        .agg(
            collect_set(when(col("exact"), col("item_id"))).alias("exact_items"),
            collect_set("item_id").alias("all_items"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    exact_items, all_items = (
        coalesce(name, array()) for name in ("exact_items", "all_items")
    )
    return (
        index.lengths()
        .join(hit_counts, "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            sort_array(exact_items).alias("item_ids"),
            sort_array(array_except(all_items, exact_items)).alias("near_item_ids"),
            (n_hit > 0).alias("contaminated"),
        )
    )


def _build_probes(starts: DataFrame, ranked_terms: DataFrame, slop: int) -> DataFrame:
    """Expand each candidate start into the postings to look up, one per term and allowed shift."""
    shifts = explode(lit(list(range(-slop, slop + 1))))
    probes = starts.join(ranked_terms, "phrase_id").withColumn("shift", shifts)
    return probes.withColumn("position", col("start") + col("offset") + col("shift"))
