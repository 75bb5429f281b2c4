"""End-to-end tests that run jobs through the CLI and check their output."""

import pyarrow.compute as pc
import pytest

from tardygrade import schema as S
from tardygrade.cli import build_parser, main
from tardygrade.queries.inputs_sql import WITH_CHARGES
from tardygrade.queries.profiles_sql import CLASS_DISTRIBUTION
from tardygrade.queries.training import score_delivered_files
from tardygrade.sources.tables import read_table
from tests.helpers import assert_matches_sql, run_sql, write_raw_files

NEW_KEYS_SQL = (
    f"{WITH_CHARGES} SELECT id_cliente, safra_ref FROM joined WHERE origin = 'new'"
)


def test_cli_defaults_to_full_training_settings():
    score_args = build_parser().parse_args(["score", "in", "out"])
    assert (score_args.rounds, score_args.refit_rounds, score_args.patience) == (
        2000,
        3000,
        50,
    )
    holdout_args = build_parser().parse_args(["score-holdout", "in", "out"])
    assert (
        holdout_args.learning_rate,
        holdout_args.feature_share,
        holdout_args.patience,
    ) == (0.02, 0.8, 100)


def test_cli_fails_and_reports_missing_input(spark, tmp_path, capsys):
    assert main(["score", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "Missing input cadastral" in capsys.readouterr().err


def test_holdout_job_scores_risky_customers_higher(spark, medium_folder, tmp_path):
    output = str(tmp_path)
    assert main(["score-holdout", medium_folder, output, "--rounds", "5"]) == 0

    summary = read_table(spark, output, "holdout_summary").first()
    split_counts_sql = f"""{WITH_CHARGES}
        SELECT count(*) FILTER (origin = 'past' AND safra_ref < '2024-10'),
            count(*) FILTER (origin = 'past' AND safra_ref >= '2024-10'),
            count(*) FILTER (origin = 'new') FROM joined"""
    _, [expected] = run_sql(medium_folder, split_counts_sql)
    assert (summary.n_train, summary.n_valid, summary.n_scored) == expected
    assert 0.75 < summary.holdout_auc < 0.99
    distribution_df = read_table(spark, output, "class_distribution")
    assert_matches_sql(distribution_df, medium_folder, CLASS_DISTRIBUTION)

    scores_by_risk_sql = f"""{WITH_CHARGES}
        SELECT avg({S.PROBABILITY}) FILTER (rate >= 0.3), avg({S.PROBABILITY}) FILTER (rate < 0.05)
        FROM '{output}/scores.csv/part-*.csv'
        JOIN (SELECT id_cliente, avg(inadimplente) AS rate FROM past GROUP BY ALL)
        USING (id_cliente)"""
    _, [(high_risk_score, low_risk_score)] = run_sql(medium_folder, scores_by_risk_sql)
    assert high_risk_score > low_risk_score


def test_reporting_commands_write_output_tables(spark, awkward_folder, tmp_path):
    output = str(tmp_path)
    assert main(["query", "class_distribution", awkward_folder, output]) == 0
    distribution_df = read_table(spark, output, "class_distribution")
    assert_matches_sql(distribution_df, awkward_folder, CLASS_DISTRIBUTION)

    assert main(["merge-revisions", awkward_folder, awkward_folder, output]) == 0
    assert (
        main(["evaluate", output, output, "--score", S.DAYS_LATE, "--threshold", "5"])
        == 0
    )
    summary = read_table(spark, output, "evaluation_summary").first()
    assert (summary.auc, summary.accuracy) == (1, 1)


def test_invalid_delivery_is_scored_and_failed_checks_are_reported(
    spark, awkward_folder
):
    report = score_delivered_files(spark, awkward_folder, rounds=2).first()
    assert report.columns_ok and report.range_ok
    assert report.n_rows > report.expected_rows and not report.rows_ok
    assert report.missing_cells > 0 and not report.nulls_ok


def test_validate_command_checks_standalone_score_file(
    spark, small_folder, tmp_path, capsys
):
    raw = write_raw_files(small_folder, tmp_path / "raw")
    output = tmp_path / "out"
    assert (
        main(
            ["score-delivery", raw, str(output), "--rounds", "1", "--score-parts", "1"]
        )
        == 0
    )
    [part_file] = output.glob("scores.csv/part-*")
    n_records = len(part_file.read_text().splitlines()) - 1
    assert f"|{n_records} " in capsys.readouterr().out
    assert main(["validate", str(part_file), f"{raw}/teste_*.csv"]) == 0
    assert f"|{n_records} " in capsys.readouterr().out


def test_tune_and_backtest_commands_report_results(
    spark, awkward_folder, tmp_path, capsys
):
    output = str(tmp_path)
    assert main(["tune", awkward_folder, output, "--rounds", "1", "--trials", "2"]) == 0
    assert capsys.readouterr().out.count('"learning_rate"') == 2
    assert read_table(spark, output, "tuning_trials").count() == 2
    assert main(["backtest", awkward_folder, output, "--rounds", "1"]) == 0
    summary = read_table(spark, output, "evaluation_summary").first()
    assert summary.n_rows == read_table(spark, output, "backtest").count() > 0


@pytest.mark.parametrize(
    "command", ["score --folds 2 --refit-rounds 1", "score-holdout"]
)
def test_scoring_job_rerun_overwrites_output(spark, small_folder, tmp_path, command):
    def run_and_count():
        assert (
            main([*command.split(), small_folder, str(tmp_path), "--rounds", "1"]) == 0
        )
        sql = "SELECT count(*) FROM '{0}/part-*{0.suffix}'"
        return {
            path.name: run_sql(tmp_path, sql.format(path))[1]
            for path in tmp_path.iterdir()
        }

    first_counts = run_and_count()
    assert "scores.csv" in first_counts and run_and_count() == first_counts


def test_query_command_applies_and_validates_parameters(
    spark, awkward_folder, tmp_path, capsys
):
    command = ["query", "label_charges", awkward_folder, str(tmp_path), "--set"]
    assert main([*command, "days_to_default=9"]) == 0
    min_days_sql = f"SELECT min({S.DAYS_LATE}) FROM label_charges WHERE {S.LABEL} = 1"
    assert run_sql(tmp_path, min_days_sql)[1] == [(9,)]
    assert main([*command, "rounds=9"]) == 1
    assert "takes: days_to_default" in capsys.readouterr().err
