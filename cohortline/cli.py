"""The command line: one subcommand per job. Run ``python -m cohortline --help`` for the list."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortline.catalog import COHORT_MODULES, HOLDOUT_YEAR, STUDY_YEARS
from cohortline.errors import StudyError, UnusableInputError
from cohortline.jobs import (
    balancing,
    comparison,
    consolidation,
    corrections,
    enrichment,
    full_file,
    ingest,
    scoring,
    tuning,
)
from cohortline.jobs.cohort_table import CohortTable
from cohortline.jobs.feature_selection import TOP_N, SelectionSettings, select_features
from cohortline.jobs.study import STAGES, Study
from cohortline.jobs.unique_cohort import build_unique_cohort
from cohortline.jobs.yearly_cohort import build_cohorts, get_cohort_path
from cohortline.plans import balancing as balancing_plans
from cohortline.plans import (
    cohorts,
    deliveries,
    features,
    models,
    modules,
    predictions,
    selection,
    streams,
)
from cohortline.session import build_session
from cohortline.sources.datasets import read_dataset, store
from cohortline.sources.deliveries import list_delivery_years, find_files
from cohortline.sources.layouts import collect_delivered_files
from cohortline.sources.outputs import require_replaceable
from cohortline.sources.snapshots import MAX_RETAINED_SNAPSHOTS
from cohortline.sources.spreadsheets import write_spreadsheet
from cohortline.sources.tables import read_modules
from cohortline.streaming.eligibility import EligiblePairs
from cohortline.streaming.ingest import LineIngest
from cohortline.streaming.monitors import Monitor, monthly_quality, quarterly_metrics
from cohortline.streaming.runner import run_available_now, run_continuously, read_inbox

Query = Callable[[SparkSession, str], DataFrame]

# Spark warns about every header and every large tree, which would bury the jobs' own warnings.
QUIET_LOG_CONFIG = {"spark.log.level": "ERROR"}


def get_named_queries() -> dict[str, Query]:
    """Every ready-made query of :mod:`cohortline.plans`, by name."""
    return {
        name: function
        for module in (
            deliveries,
            modules,
            cohorts,
            features,
            balancing_plans,
            selection,
            models,
            predictions,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }


def _build_selection_settings(args: Namespace) -> SelectionSettings:
    return SelectionSettings(top_n=args.top_n, fill_from_train=args.fill_from_train)


def _study(spark: SparkSession, args: Namespace) -> None:
    """Run the whole study from delivered files, or go on where it stopped."""
    options = {
        "file_names": dict(args.file_name),
        "strict": args.strict,
        "spreadsheet": args.spreadsheet,
    }
    study = Study(
        spark,
        args.delivery,
        args.output,
        args.years,
        _build_selection_settings(args),
        **options,
    )
    study.run(args.start_at, args.stop_after)
    if args.stop_after == STAGES[-1]:
        study.results().orderBy("place").show(truncate=False)


def _load_modules(spark: SparkSession, args: Namespace) -> None:
    """Load the five modules of a delivery into typed tables."""
    ingest.load_modules(spark, args.delivery, args.output, dict(args.file_name))


def _load_members(spark: SparkSession, args: Namespace) -> None:
    """Load the social programme files of a delivery into one member table."""
    ingest.load_members(spark, args.delivery, args.output, dict(args.file_name))


def _cohort(spark: SparkSession, args: Namespace) -> None:
    """Build the labelled cohort of each given year from its delivered files."""
    options = dict(args.file_name), args.strict, args.spreadsheet
    if failed := build_cohorts(spark, args.years, args.delivery, args.output, *options)[
        "failed_years"
    ]:
        raise UnusableInputError(
            f"no cohort was written for {', '.join(map(str, failed))}"
        )


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Unite yearly cohorts into one CSV data set."""
    locations = {year: get_cohort_path(args.cohorts, year) for year in args.years}
    locations |= {int(year): path for year, path in args.location}
    consolidation.consolidate_years(spark, locations, args.output, args.spreadsheet)


def _select(spark: SparkSession, args: Namespace) -> None:
    """Test and rank the candidate features, and write the top-N data set."""
    select_features(
        spark,
        args.cohort,
        args.output,
        _build_selection_settings(args),
        args.spreadsheet,
    )


def _balance(spark: SparkSession, args: Namespace) -> None:
    """Split a feature table and oversample its training part."""
    options = {"standardise": args.standardise, "spreadsheet": args.spreadsheet}
    balancing.balance_training(spark, args.features, args.output, args.split, **options)


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Train five classifiers and rank them on the test set."""
    comparison.rank_models(
        spark, args.train, args.test, args.output, spreadsheet=args.spreadsheet
    )


def _tune(spark: SparkSession, args: Namespace) -> None:
    """Choose the forest's depth by cross-validation and measure it on the held-out years."""
    tuning.tune_forest(
        spark, args.features, args.output, args.depths, args.folds, args.first_test_year
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the risk model and save it with its preparation."""
    scoring.train_risk_model(spark, args.features, args.model)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a raw cohort with a saved risk model."""
    scoring.score_cohort(spark, args.model, args.cohort, args.output)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Write the wide research file from the module tables."""
    needed = read_modules(spark, args.tables, ["histories", "women", *args.attach])
    enrichment.build_wide_file(
        needed, args.output, args.attach, args.strict, args.spreadsheet
    )


def _enrich_all(spark: SparkSession, args: Namespace) -> None:
    """Write each year's full research file, with every column of every linkable file of a delivery."""
    years = list_delivery_years(spark, args.delivery)
    files = find_files(
        spark,
        args.delivery,
        years,
        full_file.BASE_MODULES,
        dict(args.file_name),
        others=True,
    )
    full_file.build_full_files(spark, files, args.output)


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write the cohort with one row per woman, and quarantine those with conflicting rows."""
    build_unique_cohort(read_modules(spark, args.tables, COHORT_MODULES), args.output)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Build the years of the cohort table that are still open."""
    table = CohortTable(spark, args.output)
    table.resume(read_modules(spark, args.tables, COHORT_MODULES))
    table.status().orderBy("anio").show()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one year of the cohort table."""
    CohortTable(spark, args.output).refresh(
        read_modules(spark, args.tables, COHORT_MODULES), args.year
    )


def _merge_histories(spark: SparkSession, args: Namespace) -> None:
    """Merge re-sent and corrected histories into the table of current answers."""
    corrections.merge_by_year_received(read_dataset(spark, args.histories), args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Copy any stored data set to UTF-8 CSV that spreadsheet programs open correctly."""
    write_spreadsheet(read_dataset(spark, args.dataset), args.output)


def _read_input_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return read_inbox(spark, inbox, read_dataset(spark, inbox).schema)


def _run_streaming_job(job: DataStreamWriter, args: Namespace) -> None:
    if args.every:
        run_continuously(job, args.every)
    else:
        run_available_now(job)


def _watch_lines(spark: SparkSession, args: Namespace) -> None:
    """Load the delivered lines that arrive in a folder into one typed table per module."""
    files = collect_delivered_files(read_dataset(spark, args.files))
    _run_streaming_job(
        LineIngest(files, args.output).job(_read_input_stream(spark, args.lines)), args
    )


def _watch_eligible(spark: SparkSession, args: Namespace) -> None:
    """Emit eligible women from the histories and interviews that arrive in two folders."""
    pairs = EligiblePairs(spark, args.output)
    pairs.spread_hot_keys(
        read_dataset(spark, args.histories), read_dataset(spark, args.women)
    )
    _run_streaming_job(
        pairs.job(
            _read_input_stream(spark, args.histories),
            _read_input_stream(spark, args.women),
        ),
        args,
    )


def _watch_quality(spark: SparkSession, args: Namespace) -> None:
    """Keep the monthly quality figures of the examinations that arrive in a folder."""
    health = _read_input_stream(spark, args.health)
    _run_streaming_job(
        Monitor(
            spark, args.output, monthly_quality, health.schema, args.keep_snapshots
        ).job(health),
        args,
    )


def _watch_metrics(spark: SparkSession, args: Namespace) -> None:
    """Keep each model's quarterly metrics from the predictions that arrive in a folder."""
    logged = _read_input_stream(spark, args.predictions)
    _run_streaming_job(
        Monitor(
            spark, args.output, quarterly_metrics, logged.schema, args.keep_snapshots
        ).job(logged),
        args,
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables, and store or show its result."""
    if args.output:
        require_replaceable(spark, args.output)
    result = get_named_queries()[args.name](spark, args.tables)
    if args.output:
        store(result, args.output)
    else:
        result.show(args.show, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cohortline",
        description="Pregnancy-loss cohorts and risk models on Apache Spark.",
    )
    repeatable = {"type": _assignment, "action": "append", "default": []}
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        help="a Spark setting for the session",
        **repeatable,
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(path)
        if "delivery" in paths:
            hint = (
                "how the names of a module's files start, if not with the module's name"
            )
            subparser.add_argument(
                "--file-name", metavar="MODULE=START", help=hint, **repeatable
            )
        return subparser

    study = command(_study, "delivery", "output")
    study.add_argument(
        "--start-at", choices=STAGES, help="redo this stage and all later ones"
    )
    study.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    cohort = command(_cohort, "delivery", "output")
    consolidate = command(_consolidate, "cohorts", "output")
    consolidate.add_argument(
        "--location",
        metavar="YEAR=PATH",
        help="a cohort that lies elsewhere",
        **repeatable,
    )
    for subparser in (study, cohort, consolidate):
        subparser.add_argument(
            "--years", type=int, nargs="+", default=list(STUDY_YEARS)
        )
    for subparser in (study, cohort):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail a year in which a join is not one-to-one",
        )
    select = command(_select, "cohort", "output")
    for subparser in (study, select):
        subparser.add_argument(
            "--top-n", type=int, default=TOP_N, help="how many features to keep"
        )
        subparser.add_argument(
            "--fill-from-train",
            action="store_true",
            help="take medians from training rows only",
        )
    balance = command(_balance, "features", "output")
    balance.add_argument(
        "--split", help="a stored assignment of rows to train and test"
    )
    balance.add_argument(
        "--standardise",
        action="store_true",
        help="scale features before finding neighbours",
    )
    compare = command(_compare, "train", "test", "output")
    tune = command(_tune, "features", "output")
    tune.add_argument("--depths", type=int, nargs="+", default=list(tuning.DEPTHS))
    tune.add_argument("--folds", type=int, default=tuning.N_FOLDS)
    tune.add_argument("--first-test-year", type=int, default=HOLDOUT_YEAR)
    command(_train, "features", "model")
    command(_score, "model", "cohort", "output")
    command(_load_modules, "delivery", "output")
    command(_load_members, "delivery", "output")
    enrich = command(_enrich, "tables", "output")
    enrich.add_argument(
        "--attach",
        nargs="+",
        default=enrichment.ENRICHMENT_MODULES,
        help="tables to attach",
    )
    enrich.add_argument(
        "--strict",
        action="store_true",
        help="fail if a module has several rows for a woman",
    )
    command(_enrich_all, "delivery", "output")
    for subparser in (study, cohort, consolidate, select, balance, compare, enrich):
        subparser.add_argument(
            "--spreadsheet",
            action="store_true",
            help="write CSV with a byte order mark",
        )
    command(_deduplicate, "tables", "output")
    command(_resume, "tables", "output")
    command(_refresh, "tables", "output").add_argument("year", type=int)
    command(_merge_histories, "histories", "output")
    command(_export, "dataset", "output")
    watch_lines = command(_watch_lines, "files", "lines", "output")
    watch_eligible = command(_watch_eligible, "histories", "women", "output")
    monitors = command(_watch_quality, "health", "output"), command(
        _watch_metrics, "predictions", "output"
    )
    for subparser in monitors:
        subparser.add_argument(
            "--keep-snapshots",
            type=int,
            default=MAX_RETAINED_SNAPSHOTS,
            help="of those this run writes",
        )
    for subparser in (watch_lines, watch_eligible, *monitors):
        subparser.add_argument(
            "--every",
            type=int,
            metavar="SECONDS",
            help="keep running instead of catching up once",
        )
    query = command(_query, "tables")
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--output", help="store the whole result here as Parquet")
    query.add_argument(
        "--show", type=int, default=50, help="how many rows to print otherwise"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cohortline").setLevel(logging.INFO)
    try:
        args.run(build_session(settings=QUIET_LOG_CONFIG | dict(args.conf)), args)
    except StudyError as error:
        print(f"cohortline: {error}", file=sys.stderr)
        return 1
    return 0
