"""Streaming results match batch results regardless of arrival order, restarts and replays."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tardygrade import schema as S
from tardygrade.cli import main
from tardygrade.errors import InputError
from tardygrade.operators.features import main_features_from_standings
from tardygrade.queries import streams_sql
from tardygrade.queries.files_sql import READ_CHARGE_FILES
from tardygrade.sources.tables import read_table_stream
from tardygrade.streaming import ingest, outcomes, scoring
from tardygrade.streaming.sinks import AppendTable, UpsertTable, run
from tests import awkward_tables
from tests.helpers import assert_matches_sql, assert_same_rows, run_sql, write_raw_files

TYPED_CHARGES_SQL = f"SELECT * EXCLUDE (row_id) FROM ({READ_CHARGE_FILES})"


class IncrementalSource:
    """A copy of the edge-case tables in which one table is written one part file at a time."""

    def __init__(self, root: Path, name: str):
        tables = awkward_tables.build()
        self.table = tables.pop(name)
        self.parts = root / "input" / f"{name}.parquet"
        self.parts.mkdir(parents=True)
        self.folder = awkward_tables.write(root / "input", tables)
        self.job = str(root / "job")

    def deliver(self, *parts: int, of: int = 3) -> None:
        for part in parts:
            rows = self.table.take(list(range(part, len(self.table), of)))
            pq.write_table(rows, self.parts / f"{part}.parquet")

    def run(self, command: str, *options: str) -> None:
        assert (
            main([command, self.folder, self.job, "--files-per-batch", "1", *options])
            == 0
        )


def run_with_crash_and_resume(stream_source, monkeypatch, run_job, last_table):
    """Fail after the second batch has written its output but before it commits; then resume."""
    original_append = AppendTable.append

    def append_and_crash(table, df, batch_id):
        original_append(table, df, batch_id)
        if batch_id == 1 and table.path.endswith(last_table):
            raise OSError("stopped by the test")

    stream_source.deliver(0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(AppendTable, "append", append_and_crash)
        run_job()
    stream_source.deliver(2)
    run_job()


@pytest.mark.parametrize(
    "command, source, table_in, sql",
    [
        (
            "stream-cohorts",
            S.PAST_CHARGES,
            outcomes.cohort_rates_table,
            streams_sql.STREAM_COHORT_DEFAULT_RATES,
        ),
        (
            "stream-standings",
            S.PAST_CHARGES,
            outcomes.standings_table,
            streams_sql.STREAM_CUSTOMER_HISTORY,
        ),
        (
            "stream-labels",
            S.CHARGE_REVISIONS,
            outcomes.labels_table,
            streams_sql.STREAM_LABEL_CORRECTIONS,
        ),
    ],
    ids=["cohorts", "standings", "labels"],
)
def test_sink_recovers_from_crash(
    spark, tmp_path, monkeypatch, command, source, table_in, sql
):
    stream_source = IncrementalSource(tmp_path, source)
    table = table_in(stream_source.job)
    run_with_crash_and_resume(
        stream_source, monkeypatch, lambda: stream_source.run(command), table.path
    )
    assert_matches_sql(table.read(spark).drop("latest"), stream_source.folder, sql)


def test_records_are_buffered_until_header_arrives_and_loaded_once(
    spark, tmp_path, monkeypatch
):
    stream_source = IncrementalSource(tmp_path, S.INPUT_LINES)

    def run_job():
        lines_df = read_table_stream(
            spark, stream_source.folder, S.INPUT_LINES, files_per_batch=1
        )
        run(ingest.ingest_charge_lines(lines_df, stream_source.job))

    run_with_crash_and_resume(stream_source, monkeypatch, run_job, "charges")
    assert_matches_sql(
        ingest.read_charges(spark, stream_source.job),
        stream_source.folder,
        TYPED_CHARGES_SQL,
    )


@pytest.fixture
def batches_per_read(monkeypatch):
    """Record how many batches each table read scans, with a snapshot every two batches."""
    batch_counts = []
    original_batches = AppendTable.batches

    def spy_batches(table, spark, first, last):
        batch_counts.append(last - first + 1)
        return original_batches(table, spark, first, last)

    monkeypatch.setattr(AppendTable, "batches", spy_batches)
    for module in (ingest, outcomes):
        monkeypatch.setattr(
            module, "UpsertTable", partial(UpsertTable, snapshot_every=2)
        )
    return batch_counts


def test_label_corrections_read_bounded_number_of_batches(
    spark, tmp_path, batches_per_read
):
    stream_source = IncrementalSource(tmp_path, S.CHARGE_REVISIONS)
    stream_source.deliver(*range(6), of=6)
    stream_source.run("stream-labels")
    assert max(batches_per_read) == 2
    labels_df = outcomes.labels_table(stream_source.job).read(spark).drop("latest")
    assert_matches_sql(
        labels_df, stream_source.folder, streams_sql.STREAM_LABEL_CORRECTIONS
    )


def test_ingestion_reads_bounded_number_of_batches(spark, tmp_path, batches_per_read):
    stream_source = IncrementalSource(tmp_path, S.INPUT_LINES)
    stream_source.deliver(*range(6), of=6)
    lines_df = read_table_stream(
        spark, stream_source.folder, S.INPUT_LINES, files_per_batch=1
    )
    run(ingest.ingest_charge_lines(lines_df, stream_source.job))
    assert max(batches_per_read) == 2
    pending_rows = AppendTable(f"{stream_source.job}/waiting").batch(spark, 5).collect()
    assert sorted(row.file_name for row in pending_rows) == [
        "dev_headless.csv",
        "teste_headless.csv",
    ]
    assert_matches_sql(
        ingest.read_charges(spark, stream_source.job),
        stream_source.folder,
        TYPED_CHARGES_SQL,
    )


def test_csv_files_are_ingested_incrementally(spark, small_folder, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    for datasets in (["dev", "info"], ["teste"]):
        write_raw_files(small_folder, input_dir, datasets)
        assert (
            main(["stream-ingest", str(input_dir), job_dir, "--files-per-batch", "3"])
            == 0
        )
    _, expected = run_sql(small_folder, TYPED_CHARGES_SQL)
    loaded = [
        (Path(row[0]).name, *row[1:])
        for row in ingest.read_charges(spark, job_dir).collect()
    ]
    assert_same_rows(loaded, expected)
    numbered_sql = f"""
        SELECT file_name, rank() OVER (PARTITION BY file_name ORDER BY line_no) record_no,
            * EXCLUDE (file_name, line_no) FROM ({TYPED_CHARGES_SQL})"""
    assert_matches_sql(
        ingest.read_numbered_charges(spark, job_dir), small_folder, numbered_sql
    )
    record_filter = "line_no > 1 AND line_text <> '' AND dataset IN ('dev', 'teste')"
    _, [(n_records,)] = run_sql(
        small_folder, f"SELECT count(*) FROM input_lines WHERE {record_filter}"
    )
    assert ingest.read_rejected(spark, job_dir).count() == n_records - len(loaded)


def test_snapshot_batch_contains_all_keys(spark, tmp_path):
    table = UpsertTable(str(tmp_path), ["key"], snapshot_every=2)
    with pytest.raises(InputError, match="No batch"):
        table.read(spark)
    for batch_id, keys in enumerate([["a", "b", None], ["b"], ["c"], [None]]):
        batch_df = spark.createDataFrame(
            [(key, batch_id) for key in keys], "key string, value int"
        )
        table.upsert(batch_df, batch_id)
    assert dict(table.read(spark).collect()) == {"a": 0, "b": 1, "c": 2, None: 3}
    assert not any("batch_id=1" in name for name in table.read(spark).inputFiles())
