"""Predefined reports for the corpus operators. Each takes a SparkSession and a table directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tardygrade.errors import InputError
from tardygrade.llm.decontamination import find_contamination
from tardygrade.llm.licenses import LICENSE_NAMES, scan_licenses
from tardygrade.llm.near_duplicates import near_duplicate_classes
from tardygrade.llm.packing import Packing, pack_documents
from tardygrade.llm.personal_data import PATTERN_KINDS
from tardygrade.llm.quality import fit_quality_model
from tardygrade.llm.sanitisation import sanitise
from tardygrade.llm.substrings import remove_repeats
from tardygrade.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a 25% holdout and score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(_join_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
        _array_size("near_item_ids").alias("n_near_items"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label documents by licence notice. Base columns cover only exact licence name matches."""
    names = [notice.phrase for notice in LICENSE_NAMES]
    exact = F.filter(
        "matches", lambda match: (match["edits"] == 0) & match["phrase"].isin(names)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(exact).alias("n_base"),
        array_min(exact["word"]).alias("first_word"),
        array_max(exact["word"]).alias("last_word"),
        _join_distinct(exact["label"]).alias("base_labels"),
        _join_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
        _format_spans(col("matches"), "label").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and hash the remaining words."""
    normalized_text = trim(regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's placement and checksum."""
    pieces = standard_packing(read_table(spark, data_dir, "documents")).pieces
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the minimum id in its class of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans redacted from each document. The base hash covers only pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "document.doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(_format_spans(filter_spans(*PATTERN_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> Packing:
    """Pack ``docs`` with the byte-level tokenizer in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), END_OF_DOCUMENT
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _join_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _format_spans(spans: Column, field: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span[field], span["start"], span["end"])
    )
    return array_join(formatted, ",")
