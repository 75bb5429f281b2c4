"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from tardygrade import schema as S
from tardygrade.errors import InputError
from tardygrade.functions.billing import STANDARD_THRESHOLD
from tardygrade.models import validation
from tardygrade.models.boosting import BoostingSettings, repartition_for_boosting
from tardygrade.models.store import ScoringModel
from tardygrade.operators.charges import PLACEHOLDER_LABEL, with_label
from tardygrade.operators.contacts import build_contact_lists, with_probabilities
from tardygrade.operators.metrics import select_scored_rows
from tardygrade.operators.splits import FOLDS, split_by_cohort
from tardygrade.plans import monthly, retraining, scoring
from tardygrade.plans.evaluation import write_evaluation
from tardygrade.plans.ingest import ingest_input_lines
from tardygrade.plans.matrices import main_feature_table, build_training_matrix
from tardygrade.plans.portfolio import Portfolio
from tardygrade.plans.score_checks import validate_score_file
from tardygrade.queries.catalog import all_queries
from tardygrade.rules import Rules
from tardygrade.sources.records import read_input_lines
from tardygrade.sources.tables import read_table, read_table_stream, write_tables
from tardygrade.streaming import outcomes, sinks
from tardygrade.streaming.ingest import ingest_charge_files
from tardygrade.streaming.scoring import prepare_scoring, score_charge_stream

Args = argparse.Namespace

# Reports that can be longer than this preview are also written as tables.
_PREVIEW_ROWS = 100

_ARGUMENTS = {
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "input": {"help": "folder of the input tables or semicolon CSV files"},
    "output": {"help": "folder for the results; a rerun replaces them"},
    "model": {"help": "folder of the stored model"},
    "job": {
        "help": "folder for the stream's tables and progress; a rerun resumes from it"
    },
    "scores": {"help": "score file, or folder of its parts"},
    "charges": {
        "help": "CSV file, or file pattern, of the charges that were to be scored"
    },
    "revisions": {"help": "folder of the charge_revisions table"},
    "--skip-bad-records": {
        "action": "store_true",
        "help": "go on without bad CSV records",
    },
    "--strict": {"action": "store_true", "help": "stop at a bad record"},
    "--carry-history": {
        "action": "store_true",
        "help": "give new charges their customer's past history and the training medians",
    },
    "--no-placeholder": {
        "action": "store_true",
        "help": "keep the placeholder label of new charges out of the default history",
    },
    "--folds": {"type": int, "default": FOLDS, "help": "cross-validation folds"},
    "--patience": {
        "type": int,
        "help": "boosting rounds without a better AUC before stopping",
    },
    "--refit-rounds": {
        "type": int,
        "default": scoring.REFIT_ROUNDS,
        "help": "trees of the refit",
    },
    "--score-parts": {"type": int, "help": "number of part files in scores.csv"},
    "--trials": {"type": int, "default": validation.TRIALS, "help": "settings to try"},
    "--score": {
        "default": S.BUREAU_GRADE,
        "help": "column of past_charges to evaluate",
    },
    "--threshold": {
        "type": float,
        "default": STANDARD_THRESHOLD,
        "help": "score to act from",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
    "--calibrate": {
        "action": "store_true",
        "help": "map scores to out-of-fold default shares",
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=JSON",
        "help": "a parameter of the query, such as rounds=2000",
    },
    "--days-to-default": {
        "type": int,
        "help": "days late from which a charge is a default",
    },
    "--providers": {"nargs": "+", "help": "e-mail domains that count as public"},
    "--date-format": {"help": "Spark datetime pattern of the dates in CSV files"},
    "--missing-tokens": {
        "nargs": "+",
        "help": "further CSV fields that stand for no value",
    },
}


def score(spark: SparkSession, args: Args) -> DataFrame:
    """Cross-validate, evaluate, refit, and write a probability for every new charge."""
    scoring.score_cross_validated(
        _open_portfolio(spark, args),
        args.output,
        _build_boosting_settings(args),
        refit_rounds=args.refit_rounds,
        patience=args.patience,
        folds=args.folds,
        carry_history=args.carry_history,
        score_parts=args.score_parts,
    )
    return read_table(spark, args.output, "classification_report")


def score_holdout(spark: SparkSession, args: Args) -> DataFrame:
    """Validate the extended features on the latest three cohorts, refit, and score."""
    scoring.score_temporal_holdout(
        _open_portfolio(spark, args),
        args.output,
        _build_boosting_settings(args),
        patience=args.patience,
        placeholder=None if args.no_placeholder else PLACEHOLDER_LABEL,
        score_parts=args.score_parts,
    )
    return read_table(spark, args.output, "holdout_summary")


def score_delivery(spark: SparkSession, args: Args) -> DataFrame:
    """Go from the good records of raw files to a score file, and check that file."""
    lines = read_input_lines(spark, args.input)
    return scoring.score_delivery(
        lines,
        args.output,
        _build_boosting_settings(args),
        score_parts=args.score_parts,
        rules=_build_rules(args),
    )


def validate(spark: SparkSession, args: Args) -> DataFrame:
    """Check a score file's header, row count, probability range and missing cells."""
    return validate_score_file(spark, args.scores, args.charges)


def load(spark: SparkSession, args: Args) -> DataFrame:
    """Load raw CSV files into typed tables, and set bad records aside."""
    lines = read_input_lines(spark, args.input)
    return ingest_input_lines(lines, args.output, args.strict, _build_rules(args))


def train(spark: SparkSession, args: Args) -> None:
    """Fit on all past charges and store the model with its medians and categories."""
    fit = monthly.train_calibrated if args.calibrate else monthly.train_and_store
    fit(
        _open_portfolio(spark, args, with_new=False),
        args.model,
        _build_boosting_settings(args),
    )


def retrain(spark: SparkSession, args: Args) -> DataFrame:
    """Train on the revised history, and replace the stored model if the new one ranks better."""
    portfolio = _open_portfolio(
        spark, args, False, ScoringModel.stored_rules(spark, args.model)
    )
    revisions = read_table(spark, args.revisions, S.CHARGE_REVISIONS)
    revised = retraining.apply_revisions(portfolio, revisions)
    return retraining.retrain_and_promote(
        revised, args.model, _build_boosting_settings(args)
    )


def score_stored(spark: SparkSession, args: Args) -> None:
    """Score new charges with a stored model into a table by cohort, and list whom to contact."""
    portfolio = _open_portfolio(
        spark, args, True, ScoringModel.stored_rules(spark, args.model)
    )
    scores = monthly.score_with_stored_model(portfolio, args.model, args.output)
    charges = with_probabilities(portfolio.tables[S.NEW_CHARGES], scores)
    contacts = build_contact_lists(charges, threshold=args.threshold)
    write_tables(spark, args.output, {"customers_to_contact": contacts})


def merge_revisions(spark: SparkSession, args: Args) -> None:
    """Write the past charges anew with late payments and corrections merged in."""
    history = read_table(spark, args.input, S.PAST_CHARGES)
    revisions = read_table(spark, args.revisions, S.CHARGE_REVISIONS)
    monthly.update_history(
        history, revisions, args.output, _build_rules(args).days_to_default
    )


def evaluate(spark: SparkSession, args: Args) -> DataFrame:
    """Write the evaluation tables of any score column of the past charges."""
    charges = read_table(spark, args.input, S.PAST_CHARGES)
    scored = select_scored_rows(
        with_label(charges, _build_rules(args).days_to_default), args.score
    )
    return write_evaluation(scored, args.output, args.threshold)


def tune(spark: SparkSession, args: Args) -> DataFrame:
    """Search the tree settings for the best AUC on the latest three cohorts."""
    matrix, _ = build_training_matrix(_open_portfolio(spark, args, with_new=False))
    trials = validation.tune(
        *split_by_cohort(repartition_for_boosting(matrix)),
        _build_boosting_settings(args),
        args.trials,
    )
    write_tables(spark, args.output, {"tuning_trials": trials})
    return trials


def backtest(spark: SparkSession, args: Args) -> DataFrame:
    """Replay monthly retraining over the latest three cohorts, and evaluate the result."""
    portfolio = _open_portfolio(spark, args, with_new=False)
    featured = main_feature_table(portfolio.joined_past(), portfolio.rules)
    write_tables(
        spark,
        args.output,
        {"backtest": validation.backtest(featured, _build_boosting_settings(args))},
    )
    scores = read_table(spark, args.output, "backtest")
    return write_evaluation(select_scored_rows(scores, S.PROBABILITY), args.output)


def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run one of the ready-made queries, and write its result as a table of the same name."""
    chosen = all_queries()[args.name]
    result = chosen(spark, args.input, **_parse_parameters(chosen, args.set or ()))
    write_tables(spark, args.output, {args.name: result})
    return read_table(spark, args.output, args.name)


def stream_ingest(spark: SparkSession, args: Args) -> None:
    """Load raw charge files into a typed table as they arrive."""
    dialect = _build_rules(args).dialect
    writer = ingest_charge_files(
        spark, args.input, args.job, args.files_per_batch, dialect
    )
    sinks.run(writer, args.every)


def stream_cohorts(spark: SparkSession, args: Args) -> None:
    """Keep each cohort's default share current as past charges arrive."""
    charges = read_table_stream(spark, args.input, S.PAST_CHARGES, args.files_per_batch)
    days = _build_rules(args).days_to_default
    writer = outcomes.track_cohort_rates(
        charges, args.job, args.score, args.threshold, days
    )
    sinks.run(writer, args.every)


def stream_standings(spark: SparkSession, args: Args) -> None:
    """Keep each customer's history features current as past charges arrive."""
    charges = read_table_stream(spark, args.input, S.PAST_CHARGES, args.files_per_batch)
    sinks.run(
        outcomes.track_customer_state(
            charges, args.job, _build_rules(args).days_to_default
        ),
        args.every,
    )


def stream_labels(spark: SparkSession, args: Args) -> None:
    """Keep the labels of revised charges current as revisions arrive."""
    revisions = read_table_stream(
        spark, args.input, S.CHARGE_REVISIONS, args.files_per_batch
    )
    history = read_table(spark, args.input, S.PAST_CHARGES)
    days = _build_rules(args).days_to_default
    sinks.run(
        outcomes.track_label_corrections(revisions, history, args.job, days), args.every
    )


def stream_scores(spark: SparkSession, args: Args) -> None:
    """Score new charges as they arrive. The first start trains the model."""
    portfolio = Portfolio.open(
        spark, args.input, with_new=False, rules=_build_rules(args)
    )
    prepare_scoring(portfolio, args.job, _build_boosting_settings(args))
    charges = read_table_stream(spark, args.input, S.NEW_CHARGES, args.files_per_batch)
    sinks.run(
        score_charge_stream(charges, portfolio, args.job, args.threshold), args.every
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each is named after the function that runs it."""
    parser = argparse.ArgumentParser(
        "tardygrade", description="Payment-default scoring on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable,
        arguments: str,
        boosting: BoostingSettings | None = None,
        **defaults: int,
    ) -> None:
        command = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for name in arguments.split():
            command.add_argument(name, **_ARGUMENTS[name])
        for name, value in vars(boosting).items() if boosting else ():
            option = f"--{name.replace('_', '-')}"
            command.add_argument(
                option, type=type(value), default=value, help="boosting setting"
            )
        command.set_defaults(run=run, **defaults)

    raw_files = "--date-format --missing-tokens"
    label = "--days-to-default"
    portfolio = f"--skip-bad-records {raw_files} {label} --providers"
    scoring_job = f"input output {portfolio} --score-parts --patience"
    stream = "input job --every --files-per-batch"
    main_settings = scoring.MAIN_SETTINGS
    add(
        score,
        f"{scoring_job} --folds --refit-rounds --carry-history",
        main_settings,
        patience=validation.PATIENCE,
    )
    add(
        score_holdout,
        f"{scoring_job} --no-placeholder",
        scoring.HOLDOUT_SETTINGS,
        patience=scoring.HOLDOUT_EARLY_STOPPING_ROUNDS,
    )
    delivery = f"input output --score-parts {raw_files} {label} --providers"
    add(score_delivery, delivery, main_settings)
    add(validate, "scores charges")
    add(load, f"input output --strict {raw_files}")
    add(train, f"input model {portfolio} --calibrate", monthly.FINAL_SETTINGS)
    add(
        retrain,
        f"input revisions model --skip-bad-records {raw_files}",
        monthly.FINAL_SETTINGS,
    )
    add(score_stored, f"input model output --skip-bad-records {raw_files} --threshold")
    add(merge_revisions, f"input revisions output {label}")
    add(evaluate, f"input output --score --threshold {label}")
    add(tune, f"input output {portfolio} --trials", main_settings)
    add(backtest, f"input output {portfolio}", main_settings)
    add(query, "name input output --set")
    add(stream_ingest, f"{stream} {raw_files}")
    add(stream_cohorts, f"{stream} --score --threshold {label}")
    add(stream_standings, f"{stream} {label}")
    add(stream_labels, f"{stream} {label}")
    add(
        stream_scores,
        f"{stream} --threshold {label} --providers",
        monthly.FINAL_SETTINGS,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if its input cannot be used, and 0 otherwise."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tardygrade").setLevel(logging.INFO)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        report = args.run(spark, args)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    if report is not None:
        report.show(_PREVIEW_ROWS, truncate=False)
    return 0


def _open_portfolio(
    spark: SparkSession, args: Args, with_new: bool = True, base: Rules = Rules()
) -> Portfolio:
    strict = not args.skip_bad_records
    rules = _build_rules(args, base)
    return Portfolio.open(
        spark, args.input, with_new=with_new, strict=strict, rules=rules
    )


def _build_rules(args: Args, base: Rules = Rules()) -> Rules:
    given = {field.name: getattr(args, field.name, None) for field in fields(Rules)}
    return replace(
        base, **{name: value for name, value in given.items() if value is not None}
    )


def _parse_parameters(function: Callable, assignments: Sequence[str]) -> dict:
    known = list(inspect.signature(function).parameters)[2:]
    values = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in known:
            raise InputError(
                f"No parameter {name}; this query takes: {', '.join(known) or 'none'}"
            )
        try:
            values[name] = json.loads(text)
        except ValueError as error:
            raise InputError(f"The value of {name} is not JSON: {text}") from error
    return values


def _build_boosting_settings(args: Args) -> BoostingSettings:
    return BoostingSettings(
        **{f.name: getattr(args, f.name) for f in fields(BoostingSettings)}
    )
