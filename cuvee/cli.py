"""The command line: one command per job. Commands share nothing but their warehouse."""

import argparse
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cuvee.learners.boosting import MAX_ROUNDS
from cuvee.learners.forest import ForestParams
from cuvee.models.signature import SignatureError
from cuvee.models.trees import BOOSTED, FOREST
from cuvee.plans import training, validation
from cuvee.plans.candidates import train_candidates
from cuvee.plans.dataset import SCORING_TABLE, load_splits, prepare_dataset, split_sizes
from cuvee.plans.exploration import explore_train_tune_score
from cuvee.plans.inference import score_table
from cuvee.plans.promotion import promote_challenger
from cuvee.plans.release import STAGES, ReleaseCycle, release_history
from cuvee.plans.rollback import MAX_AUC_DROP, review_champion
from cuvee.plans.tuning import Sweep, tune_and_register
from cuvee.session import build_session
from cuvee.sources.tables import SCHEMAS
from cuvee.sources.warehouse import NotFound, Warehouse
from cuvee.streaming.ingest import ingest_files
from cuvee.streaming.job import StreamJob, read_landing_stream
from cuvee.streaming.scoring import score_with_champion
from cuvee.tracking.registry import Registry, StoredRegistry
from cuvee.tracking.runlog import RUNS_TABLE, RunLog
from cuvee.wine import MODEL_NAME


def prepare(warehouse: Warehouse, args: Namespace) -> bool:
    """Turn a folder of delivered files into stored splits and a table to score."""
    prepare_dataset(warehouse, args.source)
    for split, size in split_sizes(warehouse).items():
        print(f"{split}: {size} rows")
    return True


def train(warehouse: Warehouse, args: Namespace) -> bool:
    """Train and register a challenger, and first a baseline if there is no champion."""
    sweep = _build_resumable_sweep(warehouse, args) if args.learner == BOOSTED else None
    versions = train_candidates(
        warehouse, args.model, forest=_build_forest_params(args), sweep=sweep
    )
    for role, version in versions.items():
        print(f"{role}: {args.model} version {version.version_no}")
    return True


def tune(warehouse: Warehouse, args: Namespace) -> bool:
    """Sweep over boosted trees on the stored splits and register the best trial."""
    dataset = load_splits(warehouse, ["train", "val"])
    version = tune_and_register(
        warehouse, dataset, args.model, _build_resumable_sweep(warehouse, args)
    )
    print(f"best trial: {args.model} version {version.version_no}")
    return True


def compare_forests(warehouse: Warehouse, args: Namespace) -> bool:
    """Fit forests of several depths and leaf sizes on the stored splits, and compare them."""
    with load_splits(warehouse, ["train", "val"]).cached() as dataset:
        training.compare_forests(
            RunLog(warehouse), dataset, args.depths, args.leaf_sizes
        ).show(100)
    return True


def validate(warehouse: Warehouse, args: Namespace) -> bool:
    """Check a version, tag it and make it the challenger. Fails if a check does."""
    if args.all_models and (args.version or not args.scores):
        raise SystemExit("--all-models needs --scores and takes no --version")
    if args.scores:
        registry = StoredRegistry(warehouse)
        scored = warehouse.table(args.scores).read()
        only = None if args.all_models else registry.version(args.model, args.version)
        report = validation.validate_candidates(
            warehouse, scored, validation.colour_slice(), only
        )
    else:
        report = validation.validate_version(warehouse, args.model, args.version)
    results = report.collect()
    for result in results:
        print(
            f"{result.model_name}: {result.status} (documented: {result.documented}, "
            f"bad scores: {result.n_bad_scores}, lowest AUC: {result.min_slice_auc})"
        )
    return all(result.status == "PASSED" for result in results)


def promote(warehouse: Warehouse, args: Namespace) -> bool:
    """Make the challenger champion. Fails if its test AUC is below the incumbent's."""
    verdict = promote_challenger(
        warehouse, args.model, load_splits(warehouse, ["test"]).rows
    )
    print(
        f"{'promoted' if verdict.promoted else 'not promoted'}: challenger AUC "
        f"{verdict.challenger_auc}, {verdict.incumbent_role} AUC {verdict.incumbent_auc}"
    )
    return verdict.promoted


def score(warehouse: Warehouse, args: Namespace) -> bool:
    """Add the champion's predictions to a stored table."""
    champion = score_table(
        warehouse.table(args.table), StoredRegistry(warehouse), args.model
    )
    print(f"{args.table} scored by {args.model} version {champion.version_no}")
    return True


def rollback(warehouse: Warehouse, args: Namespace) -> bool:
    """Go back one version and rescore a table if the champion's weekly AUC has fallen."""
    table = warehouse.table(args.table)
    tastings = warehouse.table(args.tastings).read()
    review = review_champion(warehouse, args.model, table, tastings, args.max_fall)
    print(f"first fall: {review.fall_week or 'none'}")
    print(f"champion: {args.model} version {review.champion.version_no}")
    return True


def close_runs(warehouse: Warehouse, args: Namespace) -> bool:
    """Mark the runs that stopped jobs have left at RUNNING as KILLED."""
    RunLog(warehouse, runs_table=args.log).close_abandoned(args.silent_hours)
    return True


def release(warehouse: Warehouse, args: Namespace) -> bool:
    """Run or resume a numbered cycle of prepare, train, validate, promote and score."""
    sweep = _build_sweep(args) if args.learner == BOOSTED else None
    cycle = ReleaseCycle(
        warehouse,
        args.model,
        args.cycle,
        args.source,
        _build_forest_params(args),
        sweep,
    )
    stages = cycle.run(args.until)
    print(f"stages run: {', '.join(stages) or 'none'}")
    history = release_history(warehouse, args.model)
    history.where(history.cycle_no == args.cycle).show()
    return True


def explore(warehouse: Warehouse, args: Namespace) -> bool:
    """Profile files, train a forest, replace it with a tuned model and score, all in one go."""
    explore_train_tune_score(
        warehouse,
        args.source,
        args.model,
        _build_sweep(args),
        _build_forest_params(args),
    ).show()
    return True


def ingest(warehouse: Warehouse, args: Namespace) -> bool:
    """Append the files that are new in a folder to the streamed training table."""
    return _run_stream(ingest_files(warehouse, args.source), args)


def score_arrivals(warehouse: Warehouse, args: Namespace) -> bool:
    """Score the Parquet files of lab reports that are new in a folder with the champion."""
    reports = read_landing_stream(
        warehouse.spark, args.source, SCHEMAS["wine_arrivals"]
    )
    job = score_with_champion(warehouse, reports, StoredRegistry(warehouse), args.model)
    return _run_stream(job, args)


def report(warehouse: Warehouse, args: Namespace) -> bool:
    """Run a query of cuvee.queries on a folder of tables and store its result under its name."""
    table = warehouse.table(args.query.__name__)
    table.replace(args.query(warehouse.spark, args.source))
    table.read().show()
    return True


def import_registry(warehouse: Warehouse, args: Namespace) -> bool:
    """Replace the warehouse's registry with the three registry tables in a folder."""
    StoredRegistry.imported(warehouse, Registry.in_folder(warehouse.spark, args.source))
    return True


def _run_stream(job: StreamJob, args: Namespace) -> bool:
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
    return True


def _query_named(name: str) -> Callable:
    try:
        query = pkgutil.resolve_name(f"cuvee.queries.{name}")
    except (AttributeError, ImportError, ValueError):
        query = None
    if getattr(query, "__annotations__", {}).get("return") is not DataFrame:
        raise argparse.ArgumentTypeError(f"cuvee.queries has no query {name}")
    return query


def _build_sweep(args: Namespace) -> Sweep:
    return Sweep(
        n_trials=args.trials,
        max_rounds=args.max_rounds,
        parallelism=args.parallelism,
        rounds_per_trunk=args.rounds_per_trunk,
        adaptive=not args.random_search,
    )


def _build_resumable_sweep(warehouse: Warehouse, args: Namespace) -> Sweep:
    """A sweep whose name stays the same until its best trial is registered."""
    n_tuned = sum(
        "sweep" in v.tags for v in StoredRegistry(warehouse).versions(args.model)
    )
    return replace(_build_sweep(args), name=f"{args.model} sweep {n_tuned + 1}")


def _build_forest_params(args: Namespace) -> ForestParams:
    shape = {"max_depth": args.max_depth, "min_leaf_rows": args.min_leaf_rows}
    return replace(training.UNTUNED_FOREST, n_estimators=args.trees, **shape)


def _build_parser() -> argparse.ArgumentParser:
    where = argparse.ArgumentParser(add_help=False)
    where.add_argument("--catalog", help="default: the session's current catalog")
    where.add_argument(
        "--schema", required=True, help="holds the tables, run log and registry"
    )
    where.add_argument(
        "--location", help="the schema's folder, if the catalog does not know it"
    )
    where.add_argument(
        "--table-format", help="as orc; default: parquet, or what a table has now"
    )

    model = argparse.ArgumentParser(add_help=False)
    model.add_argument("--model", default=MODEL_NAME, help="default: %(default)s")

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("source", help="the folder to read")

    watching = argparse.ArgumentParser(add_help=False)
    watching.add_argument("--every", help='keep watching the folder, as in "1 minute"')

    budgets = argparse.ArgumentParser(add_help=False)
    budgets.add_argument("--trials", type=int, default=Sweep.n_trials)
    budgets.add_argument("--max-rounds", type=int, default=MAX_ROUNDS, help="per trial")
    budgets.add_argument("--parallelism", type=int, default=Sweep.parallelism)
    budgets.add_argument(
        "--rounds-per-trunk",
        type=int,
        default=Sweep.rounds_per_trunk,
        help="that share a shuffle",
    )
    budgets.add_argument(
        "--random-search", action="store_true", help="ignore earlier trials"
    )

    forest = argparse.ArgumentParser(add_help=False)
    forest.add_argument(
        "--trees", type=int, default=ForestParams.n_estimators, help="per forest"
    )
    forest.add_argument(
        "--max-depth", type=int, default=0, help="of a forest; default: no limit"
    )
    forest.add_argument("--min-leaf-rows", type=int, default=ForestParams.min_leaf_rows)

    learner = argparse.ArgumentParser(add_help=False, parents=[forest, budgets])
    learner.add_argument(
        "--learner",
        choices=(FOREST, BOOSTED),
        default=FOREST,
        help="boosted: the best of a sweep",
    )

    parser = argparse.ArgumentParser(prog="cuvee", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        text = job.__doc__
        added = commands.add_parser(
            name, help=text, description=text, parents=[where, *options]
        )
        added.set_defaults(job=job)
        return added

    command(prepare, source)
    command(train, model, learner)
    command(tune, model, budgets)
    grid = command(compare_forests)
    grid.add_argument("--depths", type=int, nargs="+", default=training.COMPARED_DEPTHS)
    grid.add_argument(
        "--leaf-sizes", type=int, nargs="+", default=training.COMPARED_LEAF_SIZES
    )
    checks = command(validate, model)
    checks.add_argument("--version", type=int, help="default: the newest")
    checks.add_argument(
        "--scores", help="a table of logged scores; default: the validation split"
    )
    checks.add_argument(
        "--all-models", action="store_true", help="check every newest version"
    )
    command(promote, model)
    command(score, model).add_argument("--table", default=SCORING_TABLE)
    review = command(rollback, model)
    review.add_argument(
        "--table", required=True, help="one scored lab report per sample"
    )
    review.add_argument("--tastings", default="tastings", help="the table of grades")
    review.add_argument("--max-fall", type=float, default=MAX_AUC_DROP)
    repair = command(close_runs)
    repair.add_argument("--log", default=RUNS_TABLE, help="the table of runs")
    repair.add_argument("--silent-hours", type=float, default=24)
    cycle = command(release, source, model, learner)
    cycle.add_argument("--cycle", type=int, required=True)
    cycle.add_argument("--until", choices=STAGES, default=STAGES[-1])
    command(explore, source, model, forest, budgets)
    command(ingest, source, watching)
    command(score_arrivals, source, model, watching)
    command(report, source).add_argument(
        "query", type=_query_named, help="as evaluation.roc_auc"
    )
    command(import_registry, source)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; returns the exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    warehouse = Warehouse(
        spark, args.schema, args.catalog, args.location, args.table_format
    )
    try:
        return 0 if args.job(warehouse, args) else 1
    except (NotFound, SignatureError) as error:
        print(f"cuvee: {error}", file=sys.stderr)
        return 1
