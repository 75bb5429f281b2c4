"""CLI for the corpus operators. Tables are Parquet, and existing outputs are never overwritten."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, get_json_object

from tardygrade.llm.chat import format_chats
from tardygrade.llm.decontamination import PositionalIndex, search_benchmark
from tardygrade.llm.digests import Digester
from tardygrade.llm.licenses import scan_licenses
from tardygrade.llm.near_duplicates import OrderMinHash, near_duplicate_classes
from tardygrade.llm.packing import SEQUENCE_TOKENS, pack_documents
from tardygrade.llm.quality import QualityModel, fit_quality_model
from tardygrade.llm.sanitisation import DisclosurePolicy, sanitise
from tardygrade.llm.substrings import remove_repeats
from tardygrade.llm.warc import convert_arc_to_warc
from tardygrade.sources.tables import table_path

Args = argparse.Namespace

_ARGUMENTS = {
    "docs": {"help": "a table with doc_id and text"},
    "labels": {"help": "a table with doc_id and quality, 0 or 1"},
    "benchmark": {"help": "a table with item_id and text"},
    "records": {"help": "files with one JSON record per line"},
    "archives": {"help": "a folder of ARC files, plain or gzipped"},
    "tokenizer": {"help": "a tokenizers JSON file on this machine"},
    "model": {"help": "the folder of a fitted model"},
    "index": {"help": "the folder of a positional index"},
    "output": {"help": "a folder that does not exist yet"},
    "--id-path": {
        "default": "$.id",
        "help": "where a record keeps its id (%(default)s)",
    },
    "--similarity": {
        "type": float,
        "default": OrderMinHash.threshold,
        "help": "to link two texts",
    },
    "--protected": {
        "nargs": "+",
        "default": (),
        "help": "words or phrases to protect as well",
    },
    "--weigh-rare": {
        "action": argparse.BooleanOptionalAction,
        "default": DisclosurePolicy.weigh_rare,
        "help": "whether the words that give away a rare entity go too (%(default)s)",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the token that ends a document",
    },
    "--capacity": {
        "type": int,
        "default": SEQUENCE_TOKENS,
        "help": "tokens in a sequence",
    },
}


def fit_quality(spark: SparkSession, args: Args) -> None:
    """Fit and save the quality classifier."""
    docs = spark.read.parquet(args.docs)
    labels = spark.read.parquet(args.labels)
    fit_quality_model(docs, labels).save(spark, args.model)


def quality(spark: SparkSession, args: Args) -> None:
    """Score documents with a saved quality classifier."""
    model = QualityModel.load(spark, args.model)
    model.score(spark.read.parquet(args.docs)).write.parquet(args.output)


def chats(spark: SparkSession, args: Args) -> None:
    """Render chat records with mixed schemas and compute their loss masks."""
    records = spark.read.text(args.records).select(
        get_json_object("value", args.id_path).alias("conv_id"),
        col("value").alias("record"),
    )
    format_chats(records).write.parquet(args.output)


def index(spark: SparkSession, args: Args) -> None:
    """Build and save a positional index for later benchmark searches."""
    PositionalIndex.store(spark.read.parquet(args.docs), args.index)


def contamination(spark: SparkSession, args: Args) -> None:
    """Report benchmark overlap for each document in a saved index."""
    positional_index = PositionalIndex.open(spark, args.index)
    search_benchmark(
        positional_index, spark.read.parquet(args.benchmark)
    ).write.parquet(args.output)


def licenses(spark: SparkSession, args: Args) -> None:
    """List the licence notices in each document."""
    scan_licenses(spark.read.parquet(args.docs)).write.parquet(args.output)


def cut_repeats(spark: SparkSession, args: Args) -> None:
    """Remove passages that also appear in a document with a smaller id."""
    remove_repeats(spark.read.parquet(args.docs)).write.parquet(args.output)


def convert_arc(spark: SparkSession, args: Args) -> None:
    """Convert ARC files to WARC in the warc subfolder and record errors in the damage table."""
    damage_report = convert_arc_to_warc(spark, args.archives, f"{args.output}/warc")
    damage_report.write.parquet(table_path(args.output, "damage"))


def pack(spark: SparkSession, args: Args) -> None:
    """Tokenize and pack documents, writing the sequences and certificates tables."""
    docs = spark.read.parquet(args.docs)
    packing = pack_documents(docs, args.tokenizer, args.end_id, args.capacity)
    packing.sequences().write.parquet(table_path(args.output, "sequences"))
    packing.certificates.write.parquet(table_path(args.output, "certificates"))


def fit_fingerprints(spark: SparkSession, args: Args) -> None:
    """Fit and save a byte-window rarity ranking so that later fingerprints are comparable."""
    Digester.fit(spark.read.parquet(args.docs)).save(spark, args.model)


def fingerprints(spark: SparkSession, args: Args) -> None:
    """Fingerprint documents using a saved rarity ranking."""
    digester = Digester.load(spark, args.model)
    digester.fingerprints(spark.read.parquet(args.docs)).write.parquet(args.output)


def near_duplicates(spark: SparkSession, args: Args) -> None:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    minhash = OrderMinHash(threshold=args.similarity)
    near_duplicate_classes(spark.read.parquet(args.docs), minhash).write.parquet(
        args.output
    )


def mask(spark: SparkSession, args: Args) -> None:
    """Mask personal data and the words from which it could be inferred."""
    docs = spark.read.parquet(args.docs).select("doc_id", "text")
    policy = DisclosurePolicy(
        weigh_rare=args.weigh_rare, protected=tuple(args.protected)
    )
    sanitise(docs, policy).select("document.doc_id", "text", "spans").write.parquet(
        args.output
    )


_COMMANDS = {
    fit_quality: "docs labels model",
    quality: "docs model output",
    chats: "records output --id-path",
    index: "docs index",
    contamination: "index benchmark output",
    licenses: "docs output",
    cut_repeats: "docs output",
    convert_arc: "archives output",
    pack: "docs tokenizer output --end-id --capacity",
    fit_fingerprints: "docs model",
    fingerprints: "docs model output",
    near_duplicates: "docs output --similarity",
    mask: "docs output --protected --weigh-rare",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if an input or column is missing or an output exists."""
    parser = argparse.ArgumentParser(prog="tardygrade.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        command_name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    try:
        args.run(
            SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate(), args
        )
    except AnalysisException as error:
        print(error, file=sys.stderr)
        return 1
    return 0
