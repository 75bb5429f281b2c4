"""Find passages duplicated across documents using sharded Aho-Corasick automata.

1. *Find candidates.* Identical windows have identical minimizers, so only segments around a
   minimizer shared by two documents can contain a duplicate. All other text is filtered out.
2. *Verify.* Count the windows in these segments. Consecutive windows that always occur together
   form a passage, so a document contains either the whole passage or none of its windows.
3. *Compile and scan.* Passages first seen in the same segment are compiled into one automaton.
   Text is routed to an automaton only if it contains the first window of one of its passages, and
   matching compares the actual words. Heavily loaded automata are replicated across tasks.

Counts are partially aggregated before each shuffle, and no group is larger than one document.
Shuffle hash joins build on the narrow side, which avoids sorting the texts or windows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnull,
    lag,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tardygrade.llm.tasks import Rows, all_of, map_groups, map_rows, materialize, one_of
from tardygrade.llm.words import (
    merge_spans,
    run_starts,
    sliding_minimum,
    utf8,
    window_hashes,
    word_hashes,
)

WINDOW_WORDS = 50

# The place column packs a window's segment id with its offset in this many low-order bits.
_OFFSET_BITS = 11
_WINDOWS_PER_SEGMENT = 1 << _OFFSET_BITS
_WORD_WITH_SPACE = re.compile(rb"\S+\s*")


def find_repeats(
    docs: DataFrame, width: int = WINDOW_WORDS, words_per_task: int = 20_000
) -> DataFrame:
    """Find every sequence of at least ``width`` words that also occurs in another document.

    Words are split on ASCII whitespace and compared exactly. Returns possibly overlapping spans:
    doc_id, version (a text hash that distinguishes rows with the same id), start and end as word
    offsets, and first_doc_id, the smallest id of a document containing the span's windows.

    Args:
        words_per_task: Target number of words per automaton replica. Does not affect the result.
    """
    texts = _versioned_texts(docs).filter(col("doc_id").isNotNull())
    segments = materialize(_find_candidate_segments(texts, width), "stretches")
    passages = materialize(
        _find_repeated_passages(_hash_windows(segments, width)), "passages"
    )
    scan_ranges = materialize(
        _build_scan_ranges(_hash_windows(segments, width), passages, width), "routes"
    )

    n_replicas = ceil(F.sum(col("end") - col("start")) / words_per_task)
    replica_counts = materialize(
        scan_ranges.groupBy("shard").agg(n_replicas.alias("copies")), "automaton-copies"
    )
    passage_list = collect_list(struct("offset", "windows", "first_doc_id"))
    automata = (
        passages.groupBy("shard")
        .agg(passage_list.alias("passages"))
        .join(replica_counts, "shard")
        .hint("shuffle_hash")
        .join(segments.withColumnRenamed("stretch", "shard"), "shard")
        .select("shard", explode(all_of("copies")).alias("copy"), "text", "passages")
    )
    excerpt = expr(
        "substring_index(substring_index(text, ' ', `end`), ' ', start - `end`)"
    )
    excerpts = (
        scan_ranges.join(replica_counts, "shard")
        .hint("shuffle_hash")
        .join(segments, "stretch")
        .select(
            "shard",
            one_of("copies", "stretch")[0].alias("copy"),
            excerpt.alias("text"),
            "doc_id",
            "version",
            (col("first") + col("start")).alias("first"),
        )
    )
    scan_input = automata.unionByName(excerpts, allowMissingColumns=True).withColumn(
        "text", utf8()
    )
    return map_groups(
        scan_input,
        ["shard", "copy"],
        [isnull("passages")],
        partial(_stream_through_automaton, width=width),
        "doc_id bigint, version bigint, start bigint, end bigint, first_doc_id bigint",
    )


def remove_repeats(
    docs: DataFrame, width: int = WINDOW_WORDS, words_per_task: int = 20_000
) -> DataFrame:
    """Remove every window in ``docs`` (doc_id, text) that also occurs under a smaller doc_id.

    Returns one row per input row: doc_id, text (the remaining text, with its whitespace preserved),
    n_words, n_removed and the removed spans as word offsets. Duplicates are detected on the
    original input, and those that occur only within a single document are kept.

    Null text is treated as empty. Rows that share a doc_id are not deduplicated against each other,
    and rows with a null doc_id are excluded from matching. Other columns are ignored.
    """
    duplicates = find_repeats(docs, width, words_per_task).filter(
        "first_doc_id < doc_id"
    )
    spans_to_remove = duplicates.groupBy("doc_id", "version").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    spans_to_remove = materialize(spans_to_remove, "cuts").hint("shuffle_hash")
    texts_with_spans = _versioned_texts(docs).join(
        spans_to_remove, ["doc_id", "version"], "left"
    )
    return map_rows(
        texts_with_spans.select("doc_id", "text", "spans"),
        _remove_spans,
        "doc_id bigint, text string, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>",
    )


def _versioned_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", xxhash64(utf8()).alias("version"), utf8().alias("text")
    )


def _find_candidate_segments(texts: DataFrame, width: int) -> DataFrame:
    """Extract the text segments around minimizers shared by multiple documents.

    Returns stretch (segment id), doc_id, version, first (word offset) and single-spaced text.
    """
    seed_words = max(1, width // 3)

    def compute_minimizers(rows: Rows) -> Rows:
        for doc_id, text in rows:
            words = text.split()
            if len(words) >= width:
                seeds = window_hashes(word_hashes(words), seed_words).view(np.int64)
                minimizers = sliding_minimum(seeds, width - seed_words + 1)
                bounds = run_starts(minimizers).astype(np.int32)
                yield doc_id, minimizers[bounds[:-1]], bounds[:-1], bounds[1:]

    def extract_segments(rows: Rows) -> Rows:
        for doc_id, version, text, spans in rows:
            words = text.split()
            for start, end in merge_spans(spans):
                end = min(end, len(words) - width + 1)
                for segment_start in range(start, end, _WINDOWS_PER_SEGMENT):
                    segment_end = (
                        min(segment_start + _WINDOWS_PER_SEGMENT, end) + width - 1
                    )
                    yield doc_id, version, segment_start, b" ".join(
                        words[segment_start:segment_end]
                    )

    minimizer_arrays = map_rows(
        texts.select("doc_id", "text"),
        compute_minimizers,
        "doc_id bigint, seed array<bigint>, start array<int>, end array<int>",
    )
    runs = minimizer_arrays.select("doc_id", inline(arrays_zip("seed", "start", "end")))
    runs = materialize(runs, "minimizers")
    seed_flags = runs.groupBy("seed").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    candidate_spans = (
        runs.join(materialize(seed_flags.filter("shared"), "shared-minimizers"), "seed")
        .groupBy("doc_id")
        .agg(collect_set(array("start", "end")).alias("spans"))
    )
    segments = map_rows(
        texts.join(
            materialize(candidate_spans, "suspects").hint("shuffle_hash"), "doc_id"
        ),
        extract_segments,
        "doc_id bigint, version bigint, first bigint, text binary",
    )
    # Spark's row ids use 33 bits for the row index. Use 28 so the packed place fits in a bigint.
    row_index = monotonically_increasing_id() % 2**33
    segment_id = shiftleft(spark_partition_id().cast("bigint"), 28) + row_index
    return segments.withColumns(
        {"stretch": segment_id, "text": col("text").cast("string")}
    )


def _hash_windows(segments: DataFrame, width: int) -> DataFrame:
    """Return doc_id, place, window (hash) and before (hash of the previous word in the segment)."""

    def hash_windows(rows: Rows) -> Rows:
        for doc_id, segment_id, text in rows:
            hashed_words = word_hashes(text.split())
            windows = window_hashes(hashed_words, width).view(np.int64)
            prev_word_hashes = np.zeros_like(windows)
            prev_word_hashes[1:] = hashed_words[: len(windows) - 1].view(np.int64)
            yield doc_id, segment_id << _OFFSET_BITS, windows, prev_word_hashes

    window_arrays = map_rows(
        segments.select("doc_id", "stretch", utf8()),
        hash_windows,
        "doc_id bigint, base bigint, windows array<bigint>, before array<bigint>",
    )
    offset = col("offset")
    return window_arrays.select(
        "*", posexplode("windows").alias("offset", "window")
    ).select(
        "doc_id",
        (col("base") + offset).alias("place"),
        "window",
        col("before")[offset].alias("before"),
    )


def _find_repeated_passages(windows: DataFrame) -> DataFrame:
    """Group windows that occur in multiple documents into passages.

    Returns shard and offset (the passage's location), windows (count), head (hash of the first
    window) and first_doc_id.
    """
    repeated_windows = (
        windows.groupBy("window")
        .agg(
            F.min("place").alias("place"),
            count("*").alias("occurrences"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            (F.min("before") == F.max("before")).alias("one_way_in"),
        )
        .filter("first_doc_id < last_doc_id")
        .withColumn("shard", shiftright("place", _OFFSET_BITS))
        .withColumn("offset", (col("place") % _WINDOWS_PER_SEGMENT).cast("int"))
    )
    # If a window has a single predecessor with the same frequency, the two always occur together.
    window_spec = Window.partitionBy("shard").orderBy("offset")
    continues_passage = (
        col("one_way_in")
        & (lag("offset").over(window_spec) == col("offset") - 1)
        & (lag("occurrences").over(window_spec) == col("occurrences"))
    )
    return (
        repeated_windows.withColumn(
            "opens", when(continues_passage, None).otherwise(col("offset"))
        )
        .withColumn("offset", F.max("opens").over(window_spec))
        .groupBy("shard", "offset")
        .agg(
            count("*").cast("int").alias("windows"),
            min_by("window", "place").alias("head"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
    )


def _build_scan_ranges(
    windows: DataFrame, passages: DataFrame, width: int
) -> DataFrame:
    """Return the word range (start, end) that each automaton must scan in each segment."""
    start = (col("place") % _WINDOWS_PER_SEGMENT).cast("int")
    return (
        windows.join(passages.hint("shuffle_hash"), col("window") == col("head"))
        .groupBy(shiftright("place", _OFFSET_BITS).alias("stretch"), "shard")
        .agg(
            F.min(start).alias("start"),
            F.max(start + col("windows") + width - 1).alias("end"),
        )
    )


def _stream_through_automaton(rows: Rows, width: int) -> Rows:
    """Build a word-level automaton from the first row's passages and scan the remaining rows."""
    source_text, passages, *_ = next(rows)
    vocabulary: dict[bytes, int] = {}
    source_ids = tuple(
        vocabulary.setdefault(word, len(vocabulary) + 1) for word in source_text.split()
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for passage in passages:
        start = passage["offset"]
        length = passage["windows"] + width - 1
        automaton.add_word(
            source_ids[start : start + length], (length, passage["first_doc_id"])
        )
    automaton.make_automaton()

    for text, _, doc_id, version, offset in rows:
        spans = defaultdict(list)
        word_ids = tuple(map(vocabulary.get, text.split(), repeat(0)))
        for end_index, (length, first_doc_id) in automaton.iter(word_ids):
            spans[first_doc_id].append(
                (offset + end_index + 1 - length, offset + end_index + 1)
            )
        for first_doc_id, matches in spans.items():
            for start, end in merge_spans(matches):
                yield doc_id, version, start, end, first_doc_id


def _remove_spans(rows: Rows) -> Rows:
    for doc_id, text, spans in rows:
        removed, n_words = merge_spans(spans or ()), len(text.split())
        if removed:
            words = _WORD_WITH_SPACE.findall(text)
            for start, end in removed:
                words[start:end] = repeat(b"", end - start)
            text = text[: len(text) - len(text.lstrip())] + b"".join(words)
        n_removed = sum(end - start for start, end in removed)
        yield doc_id, text.decode(errors="replace"), n_words, n_removed, removed
