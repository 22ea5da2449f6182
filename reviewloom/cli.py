"""Command-line interface with one subcommand per job, for use with ``spark-submit`` or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewloom.functions.text import english_stop_words
from reviewloom.plans import loading, training, workflows
from reviewloom.plans.workspace import TAXONOMY_PATTERN, Workspace
from reviewloom.queries import (
    classifier,
    curation,
    factors,
    models,
    ratings,
    recommendations,
    requests,
    text,
)
from reviewloom.runtime.session import build_session
from reviewloom.sources.model_store import (
    CLASSIFIER,
    RECOMMENDER,
    Lineage,
    ModelStore,
    TableRegistry,
)
from reviewloom.sources.serving import ServingArea
from reviewloom.sources.staging import stage_dump_files
from reviewloom.sources.tables import REQUEST_SCHEMA, read_stop_words, read_stream

REPORT_MODULES = (
    curation,
    ratings,
    factors,
    text,
    classifier,
    recommendations,
    models,
    requests,
)


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in report functions, keyed by name."""
    return {
        name: function
        for module in REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    return Workspace(
        spark, args.landing, args.output, args.taxonomy_pattern, args.lone_cr
    )


def _build_lineage(args: argparse.Namespace) -> Lineage:
    return Lineage(args.run_id, args.job_id, args.commit)


def _stop_words(spark: SparkSession, args: argparse.Namespace) -> list[str]:
    return (
        read_stop_words(spark, args.stop_words)
        if args.stop_words
        else english_stop_words()
    )


def _read_request_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_stream(spark, args.requests, REQUEST_SCHEMA, args.max_files)


def stage(spark: SparkSession, args: argparse.Namespace) -> str:
    """Unpack the landed archives that are not staged yet."""
    return f"staged {len(stage_dump_files(spark, args.landing, args.staging))} files"


def load(spark: SparkSession, args: argparse.Namespace) -> str:
    """Build the curated review table from all landed files."""
    curated_df = loading.load_reviews(
        _build_workspace(spark, args), args.on_malformed, not args.whole_values
    )
    return f"the curated table has {curated_df.count()} rows"


def refresh(spark: SparkSession, args: argparse.Namespace) -> str:
    """Merge newly landed files into the curated table."""
    return f"the curated table has {loading.refresh_curated_reviews(_build_workspace(spark, args)).count()} rows"


def train(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train one model on the landed files and register it."""
    workspace = _build_workspace(spark, args)
    lineage = _build_lineage(args)
    if args.model == CLASSIFIER:
        registered_model = training.train_classifier(
            workspace, lineage, _stop_words(spark, args)
        )
    else:
        registered_model = training.train_recommender(workspace, lineage)
    return f"registered {registered_model.name} version {registered_model.version_id}"


def train_both(spark: SparkSession, args: argparse.Namespace) -> str:
    """Merge newly landed files into the curated table, then retrain both models and replace the served ones."""
    training.train_both_models(
        _build_workspace(spark, args), _build_lineage(args), _stop_words(spark, args)
    )
    return f"deployed both models of run {args.run_id}"


def deploy(spark: SparkSession, args: argparse.Namespace) -> str:
    """Put the model that a run registered into production."""
    registry = (TableRegistry if args.table_registry else ModelStore)(
        spark, args.registry
    )
    deployed_model = ServingArea(spark, args.serving).deploy(
        registry, args.model, args.run_id
    )
    return f"serving {deployed_model.name} version {deployed_model.version_id}"


def serve(spark: SparkSession, args: argparse.Namespace) -> str:
    """Answer a stream of requests from the model in production."""
    serving = ServingArea(spark, args.serving)
    workflows.serve(
        serving,
        args.model,
        _read_request_stream(spark, args),
        args.answers,
        args.interval,
    ).awaitTermination()
    return f"answers are in {args.answers}"


def train_and_serve(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train one model, deploy that run, and answer the waiting requests."""
    workspace = _build_workspace(spark, args)
    lineage = _build_lineage(args)
    stream = _read_request_stream(spark, args)
    if args.model == CLASSIFIER:
        workflows.train_and_serve_classifier(
            workspace, lineage, _stop_words(spark, args), stream
        )
    else:
        workflows.train_and_serve_recommender(workspace, lineage, stream)
    return f"answers are in {workspace.answers_folder(args.model)}"


def report(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write a ready-made report as a new Parquet table."""
    get_reports()[args.name](spark, args.tables).write.parquet(args.to)
    return f"wrote {args.name} to {args.to}"


OPTIONS = {
    "model": {"choices": (CLASSIFIER, RECOMMENDER)},
    "name": {
        "choices": sorted(get_reports()),
        "metavar": "REPORT",
        "help": "one of %(choices)s",
    },
    "--landing": {
        "required": True,
        "help": "folder of review and taxonomy files, plain or gzipped",
    },
    "--staging": {"required": True, "help": "folder for the unpacked files"},
    "--output": {
        "required": True,
        "help": "folder for staged files, tables, models and answers",
    },
    "--taxonomy-pattern": {
        "default": TAXONOMY_PATTERN,
        "help": "which landed paths are taxonomy (%(default)s)",
    },
    "--lone-cr": {
        "action": "store_true",
        "help": "in review files a lone CR ends a line, like LF and CRLF",
    },
    "--on-malformed": {"choices": ("quarantine", "error"), "default": "quarantine"},
    "--whole-values": {
        "action": "store_true",
        "help": "do not cut values at their first ': '",
    },
    "--run-id": {
        "required": True,
        "help": "the run that registers, or registered, the model",
    },
    "--job-id": {"help": "the scheduler's job, kept as a tag"},
    "--commit": {"help": "the commit of the training code, kept as a tag"},
    "--stop-words": {
        "help": "folder that holds stop_words.parquet (default: a built-in English list)"
    },
    "--registry": {"required": True, "help": "a model store, such as OUTPUT/models"},
    "--table-registry": {
        "action": "store_true",
        "help": "the registry is a folder with model_versions.parquet",
    },
    "--serving": {"required": True, "help": "the serving area, such as OUTPUT/serving"},
    "--requests": {
        "required": True,
        "help": "Parquet file or folder of request_id, received_at, payload",
    },
    "--max-files": {"type": int, "help": "the most request files per batch"},
    "--answers": {
        "required": True,
        "help": "folder for the answers and the stream's progress",
    },
    "--interval": {
        "help": "keep running with a batch this often, such as '30 seconds'"
    },
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--to": {"required": True, "help": "path of the new table"},
}
WORKSPACE_OPTIONS = ("--landing", "--output", "--taxonomy-pattern", "--lone-cr")
TRAINING_OPTIONS = (
    *WORKSPACE_OPTIONS,
    "--run-id",
    "--job-id",
    "--commit",
    "--stop-words",
)
COMMANDS = {
    stage: ("--landing", "--staging"),
    load: (*WORKSPACE_OPTIONS, "--on-malformed", "--whole-values"),
    refresh: WORKSPACE_OPTIONS,
    train: ("model", *TRAINING_OPTIONS),
    train_both: TRAINING_OPTIONS,
    deploy: ("model", "--run-id", "--registry", "--table-registry", "--serving"),
    serve: (
        "model",
        "--serving",
        "--requests",
        "--answers",
        "--max-files",
        "--interval",
    ),
    train_and_serve: ("model", *TRAINING_OPTIONS, "--requests", "--max-files"),
    report: ("name", "--tables", "--to"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="reviewloom", description="Product-review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reviewloom").setLevel(logging.INFO)
    print(args.job(build_session(), args))
