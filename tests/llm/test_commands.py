"""End-to-end tests for the corpus CLI. The chat, archive and email address are synthetic."""

import json
import os

import pytest

from tardygrade.llm.cli import main
from tardygrade.llm.decontamination import find_contamination
from tardygrade.llm.digests import Digester
from tardygrade.llm.quality import fit_quality_model
from tardygrade.llm.queries import TOKENIZER_FILE
from tardygrade.llm.warc import read_warc
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, junk, prose

ROWS = [(n, (prose if n % 2 else junk)(90, n)) for n in range(20)]
ROWS += [(20, ROWS[1][1]), (21, "MIT Licence. Ask Kim at kim@mail.example"), (22, None)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("commands") / "docs")
    documents(spark, ROWS).write.parquet(path)
    return path


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def run(*args):
    assert main(list(map(str, args))) == 0


def test_saved_quality_model_matches_in_memory_model(spark, docs, out, tmp_path):
    labels_df = spark.range(20).selectExpr("id doc_id", "id % 2 quality")
    labels_df.write.parquet(f"{tmp_path}/labels")
    run("fit-quality", docs, tmp_path / "labels", tmp_path / "model")
    run("quality", docs, tmp_path / "model", out)
    docs_df = spark.read.parquet(docs)
    expected = dict(
        fit_quality_model(docs_df, labels_df).score(docs_df).drop("predicted").collect()
    )
    assert dict(spark.read.parquet(out).drop("predicted").collect()) == pytest.approx(
        expected
    )


def test_saved_fingerprint_model_matches_in_memory_model(spark, docs, out, tmp_path):
    run("fit-fingerprints", docs, tmp_path / "model")
    run("fingerprints", docs, tmp_path / "model", out)
    docs_df = spark.read.parquet(docs)
    expected = Digester.fit(docs_df).fingerprints(docs_df).collect()
    assert_same_rows(spark.read.parquet(out).collect(), expected)


def test_saved_index_detects_contamination_for_new_benchmark(
    spark, docs, out, tmp_path
):
    run("index", docs, tmp_path / "index")
    items_df = spark.createDataFrame(
        [(7, ROWS[3][1][:200])], "item_id bigint, text string"
    )
    items_df.write.parquet(f"{tmp_path}/items")
    run("contamination", tmp_path / "index", tmp_path / "items", out)
    report = spark.read.parquet(out).collect()
    assert [row.doc_id for row in report if row.contaminated] == [3]
    assert_same_rows(
        report, find_contamination(spark.read.parquet(docs), items_df).collect()
    )


@pytest.mark.parametrize(
    "command, options, condition, doc_id",
    [
        ("licenses", [], "matches.label = array('mit')", 21),
        ("cut-repeats", [], "n_removed = n_words AND n_words > 0", 20),
        ("near-duplicates", ["--similarity", 0.9], "is_duplicate", 20),
        (
            "mask",
            ["--protected", "Kim"],
            "text LIKE '%[REMOVED] [PROTECTED] [REMOVED] [EMAIL]'",
            21,
        ),
        (
            "mask",
            ["--protected", "Kim", "--no-weigh-rare"],
            "text LIKE '%Ask [PROTECTED] at [EMAIL]'",
            21,
        ),
    ],
)
def test_command_matches_only_expected_document(
    spark, docs, out, command, options, condition, doc_id
):
    run(command, docs, out, *options)
    output_df = spark.read.parquet(out)
    assert output_df.count() == len(ROWS)
    assert [row.doc_id for row in output_df.filter(condition).collect()] == [doc_id]


def test_chats_are_read_from_json_lines(spark, out, tmp_path):
    (tmp_path / "chats.jsonl").write_text(
        json.dumps({"id": "a", "prompt": "Hi", "response": "Ho"})
    )
    run("chats", tmp_path / "chats.jsonl", out)
    [chat] = spark.read.parquet(out).collect()
    assert (
        chat.conv_id,
        [segment.text for segment in chat.segments if segment.loss],
    ) == ("a", ["Ho"])


def test_convert_arc_writes_warc_and_reports_truncation(spark, out, tmp_path):
    truncated_record = b"http://a.example/ 192.0.2.1 19990203040506 text/plain 9\nhello"
    (tmp_path / "old.arc").write_bytes(truncated_record)
    run("convert-arc", tmp_path / "old.arc", out)
    assert read_warc(spark, f"{out}/warc").first().payload == b"hello"
    assert spark.read.parquet(f"{out}/damage.parquet").first().problem == "truncated"


def test_packed_sequences_match_their_certificates(spark, docs, out):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    run("pack", docs, tokenizer_path, out, "--end-id", 50256, "--capacity", 2048)
    sequences = spark.read.parquet(f"{out}/sequences.parquet").collect()
    assert sum(len(row.offsets) for row in sequences) == len(ROWS)
    assert max(len(row.ids) for row in sequences) <= 4 * 2048
    certificates = spark.read.parquet(f"{out}/certificates.parquet").collect()
    assert sum(row.sequences for row in certificates) == len(sequences)


def test_command_fails_on_missing_input_or_existing_output(spark, docs, out, capsys):
    assert main(["licenses", f"{docs}-missing", out]) == 1
    assert f"{docs}-missing" in capsys.readouterr().err
    assert main(["licenses", docs, docs]) == 1
    assert spark.read.parquet(docs).count() == len(ROWS)
