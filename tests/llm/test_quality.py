"""Tests for the quality classifier's components and held-out accuracy."""

import zlib

import numpy as np
import pytest

from tardygrade.functions.isotonic import fit_isotonic_curve
from tardygrade.llm import quality
from tardygrade.llm.quality import (
    UNTRAINED_SCORE,
    FourierFeatures,
    document_statistics,
    fit_quality_model,
)
from tardygrade.llm.queries import quality_scores
from tardygrade.llm.tasks import BROADCAST_ROWS_SETTING
from tardygrade.sources.tables import read_table
from tests.helpers import executed_plan, pairwise_auc, settings
from tests.llm.corpora import documents, junk, prose, read_table_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
TRAINING_DOCS = [(n, (prose if n % 3 else junk)(30 + n, n)) for n in range(120)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (None, 1),
        (500, None),
        (501, 1),
    ]
    docs_df = documents(spark, [*TRAINING_DOCS, (None, "no id"), (500, "no label")])
    return fit_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    z = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=1)(points)[
        :, :-1
    ]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert z @ z.T == pytest.approx(np.exp(-squared_distances / 8), abs=0.03)


def test_weights_satisfy_ridge_normal_equations(model):
    z = model.features(
        np.array([document_statistics(text.encode()) for _, text in TRAINING_DOCS])
    )
    y = np.array([n % 3 > 0 for n, _ in TRAINING_DOCS], float)
    assert model.training_rows == 120
    assert z.T @ (y - z @ model.weights) == pytest.approx(0.1 * model.weights, abs=1e-8)


def test_non_broadcast_label_join_does_not_shuffle_text(spark, small_folder):
    tables = [read_table(spark, small_folder, name) for name in ("documents", "labels")]
    expected = sorted(quality._build_training_examples(*tables).collect())
    with settings(
        spark, {BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        examples_df = quality._build_training_examples(*tables)
        udf_input_plan = (
            executed_plan(examples_df).split("EvalPython")[1].split("FileScan")[0]
        )
        assert sorted(examples_df.collect()) == expected
    assert "Exchange" not in udf_input_plan


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    scores, positive_rates = fit_isotonic_curve(
        [(0.0, 0, 2), (0.2, 3, 3), (0.6, 0, 1), (0.9, 4, 4)]
    )
    assert scores == pytest.approx([0.0, 0.3, 0.9])
    assert positive_rates == pytest.approx([0.0, 0.75, 1.0])


def test_edge_case_rows_are_scored_independently(spark, model):
    good, bad = prose(100, 1000), junk(100, 1001)
    rows = [
        (1, good),
        (1, good),
        (None, good),
        (2, bad),
        (3, None),
        (4, ""),
        (5, good + bad * 900),
    ]
    scored = model.score(documents(spark, rows)).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[None] >= 0.7 > max(scores[2], scores[5])
    assert scores[3] == scores[4]
    assert all(row.predicted == (row.score >= 0.7) for row in scored)
    assert model.score(documents(spark, [])).count() == 0


def test_untrained_model_accepts_all_documents(spark):
    docs_df = documents(spark, TRAINING_DOCS[:4])
    untrained_model = fit_quality_model(
        docs_df, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert {row.score for row in untrained_model.score(docs_df).collect()} == {
        UNTRAINED_SCORE
    }
    assert untrained_model.accepted(docs_df).count() == 4


def test_fits_with_single_training_example(spark):
    fitted_model = fit_quality_model(
        documents(spark, TRAINING_DOCS), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    )
    assert fitted_model.probability(b"anything") == 1


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, medium_folder):
    labels = dict(read_table_rows(medium_folder, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, medium_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    y_true = np.array([labels[row.doc_id] for row in held_out_rows])
    assert pairwise_auc(y_true, [row.score for row in held_out_rows]) > 0.9
    assert (y_true == [row.predicted for row in held_out_rows]).mean() > 0.9
