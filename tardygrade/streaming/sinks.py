"""Exactly-once Parquet sinks for micro-batches.

Each batch writes to its own directory and reads only the directories of earlier batches. Replays
are therefore idempotent: a retried batch sees the same state and overwrites its previous output.
A job's tables and its ``checkpoint`` share one directory and must be retained or moved together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tardygrade.errors import InputError
from tardygrade.sources.tables import list_matching_paths

SNAPSHOT_INTERVAL = 16

_BATCH_ID = "batch_id"
_BUCKET = "key_bucket"
_NUM_BUCKETS = 4096


def checkpointed_writer(stream: DataFrame, job_dir: str) -> DataStreamWriter:
    """Return a writer for ``stream`` that checkpoints under the job directory."""
    return stream.writeStream.option("checkpointLocation", f"{job_dir}/checkpoint")


def run(writer: DataStreamWriter, interval: str | None = None) -> None:
    """Process available data and return, or keep running at a trigger interval like ``1 minute``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of completed batches, partitioned by batch ID."""

    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting any previous attempt."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self._folder(batch_id))

    def read(self, spark: SparkSession, last_id: int | None = None) -> DataFrame:
        """Read the table as of batch ``last_id``, by default the latest completed batch."""
        last_id = self.last_batch(spark) if last_id is None else last_id
        return self.batches(spark, 0, last_id).drop(_BATCH_ID)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the rows of one batch."""
        return spark.read.parquet(self._folder(batch_id))

    def batches(self, spark: SparkSession, first_id: int, last_id: int) -> DataFrame:
        """Read an inclusive range of batches, including the batch ID partition column."""
        paths = map(self._folder, range(first_id, last_id + 1))
        return spark.read.option("basePath", self.path).parquet(*paths)

    def last_batch(self, spark: SparkSession) -> int:
        """Return the ID of the latest batch with a ``_SUCCESS`` marker."""
        markers = list_matching_paths(spark, f"{self._folder('*')}/_SUCCESS")
        if not markers:
            raise InputError(f"No batch has been written to {self.path} yet")
        return max(int(marker.split("/")[-2].partition("=")[2]) for marker in markers)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/{_BATCH_ID}={batch_id}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that returns the latest row for each key.

    Each batch writes only its changed rows. Every ``snapshot_every`` batches, a full snapshot is
    written instead, which bounds the history that reads must scan. Files are sorted by a hash
    bucket of the key, so lookups of a few keys can skip most row groups.
    """

    path: str
    keys: Sequence[str]
    snapshot_every: int = SNAPSHOT_INTERVAL

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace one row per key."""
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            existing_df = self._since_snapshot(df.sparkSession, batch_id - 1).drop(
                _BUCKET
            )
            df = self._latest(
                existing_df.unionByName(df.withColumn(_BATCH_ID, lit(batch_id)))
            )
            df = df.repartition(self._bucket())
        bucketed_df = df.withColumn(_BUCKET, self._bucket()).sortWithinPartitions(
            _BUCKET
        )
        AppendTable(self.path).append(bucketed_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest row for each key."""
        return self._latest(
            self._since_snapshot(spark, AppendTable(self.path).last_batch(spark))
        )

    def look_up(self, df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the latest row before ``batch_id`` per non-null key in ``df``; None for batch 0."""
        if batch_id == 0:
            return None
        existing_df = self._since_snapshot(df.sparkSession, batch_id - 1)
        keys_df = df.select(*self.keys).distinct()
        buckets = [
            bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
        ]
        pruned_df = existing_df.filter(
            f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        return self._latest(pruned_df.join(keys_df, list(self.keys), "left_semi"))

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(_NUM_BUCKETS)).cast("int")

    def _since_snapshot(self, spark: SparkSession, last_id: int) -> DataFrame:
        return AppendTable(self.path).batches(
            spark, last_id - last_id % self.snapshot_every, last_id
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = df.drop(*self.keys, _BATCH_ID, _BUCKET).columns
        latest_df = df.groupBy(*self.keys).agg(
            max_by(struct(*value_cols), _BATCH_ID).alias("row")
        )
        return latest_df.select(*self.keys, "row.*")
