"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages but the last preserve their input columns, so extra columns pass through regardless of
name. Empty input produces empty output, and null text is treated as an empty string.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from tardygrade.llm.decontamination import drop_contaminated
from tardygrade.llm.near_duplicates import drop_near_duplicates
from tardygrade.llm.quality import fit_quality_model
from tardygrade.llm.queries import standard_packing
from tardygrade.llm.sanitisation import sanitise
from tardygrade.llm.tasks import materialize
from tardygrade.sources.tables import list_matching_paths, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by a quality classifier trained on the ``labels`` table.

    Each row is classified on its own text. If no document has a label, all rows are kept.
    """
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows also count as duplicates. Rows with a null id only get exact deduplication.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for ids whose text contains a ``benchmark`` passage. Null ids are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in each row's text and update n_chars to match. Null text stays null."""
    columns = {name: col("document")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        is_changed = size("spans") > 0
        columns["n_chars"] = when(is_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    return sanitise(docs).select(*(expr.alias(name) for name, expr in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row; return the chunks with token ids, checksums and positions."""
    return standard_packing(docs).pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        df = materialize(apply_stage(spark, df, sf_dir), name)
    return df


def run_to_output(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, str]:
    """Like ``run``, but write results under ``output_dir`` and return each stage's output path.

    Each stage attempt writes to a new subdirectory, and stages with a successful attempt are
    skipped, so an interrupted job resumes where it left off. Use a new ``output_dir`` for new input.
    """
    df = read_table(spark, input_dir, "documents")
    paths = {}
    for name, apply_stage in STAGES:
        if success_markers := list_matching_paths(
            spark, f"{output_dir}/{name}/attempt-*/_SUCCESS"
        ):
            paths[name] = min(success_markers).removesuffix("/_SUCCESS")
        else:
            paths[name] = f"{output_dir}/{name}/attempt-{uuid.uuid4().hex}"
            writer = apply_stage(spark, df, input_dir).write
            stage_writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            stage_writer.parquet(paths[name])
        df = spark.read.parquet(paths[name])
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the results of the stages")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    for name, path in run_to_output(spark, args.input, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
