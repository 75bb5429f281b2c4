"""Read and write typed Parquet tables stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tardygrade.errors import InputError
from tardygrade.operators.charges import null_non_finite
from tardygrade.runtime import run_concurrently


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of part files."""
    return f"{folder}/{name}.parquet"


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any Hadoop-compatible file system."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    return len(_glob(spark, pattern)) > 0


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether any input file of ``df`` is at or under ``path``."""
    roots = [
        f"{urlsplit(match).path}/"
        for match in list_matching_paths(df.sparkSession, path)
    ]
    input_files = (f"{unquote(urlsplit(name).path)}/" for name in df.inputFiles())
    return any(name.startswith(root) for name in input_files for root in roots)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, replacing NaN and infinite values with null.

    Raises:
        InputError: If the table is missing or is not Parquet.
    """
    path = table_path(folder, name)
    if not path_exists(spark, path):
        raise InputError(f"Missing input {name}: nothing at {path}")
    try:
        df = spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(
            f"Unreadable input {name}: no Parquet schema at {path}"
        ) from error
    return null_non_finite(df)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_table``, but stream the table's existing and newly added part files."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts only a folder or a glob; use a glob so a single file works too.
    return null_non_finite(reader.parquet(table_path(folder, f"{{{name}}}")))


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Create or overwrite the named tables, leaving the rest of ``folder`` unchanged."""
    run_concurrently(
        spark,
        [
            partial(df.write.mode("overwrite").parquet, table_path(folder, name))
            for name, df in tables.items()
        ],
    )


def _glob(spark: SparkSession, pattern: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    file_system = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system.globStatus(path) or []
