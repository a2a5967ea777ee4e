"""Command-line interface: ``rankflow JOB --source FOLDER [options]``.

Each job is a subcommand, with its keyword-only parameters exposed as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rankflow.plans.activities import jobs as activities
from rankflow.plans.click_model import features as click_features
from rankflow.plans.click_model import jobs as click_model
from rankflow.plans.coverage import jobs as coverage
from rankflow.plans.enrichment import jobs as enrichment
from rankflow.plans.evaluation import jobs as evaluation
from rankflow.plans.ingest import jobs as ingest
from rankflow.plans.ranking import jobs as ranking
from rankflow.plans.rates import jobs as rates
from rankflow.plans.search import jobs as search
from rankflow.plans.splits import jobs as splits
from rankflow.plans.visits import jobs as visits
from rankflow.reporting import log
from rankflow.session import build_session
from rankflow.sources.csv_files import MissingColumnError
from rankflow.sources.schemas import LAYOUTS
from rankflow.sources.sinks import write_csv, write_parquet
from rankflow.sources.tables import UNION_SOURCES, Source, Tables
from rankflow.streaming import jobs as streaming

MODULES = (
    ranking,
    rates,
    evaluation,
    splits,
    visits,
    coverage,
    enrichment,
    click_features,
    click_model,
    search,
    activities,
    ingest,
    streaming,
)
WRITERS = {"parquet": write_parquet, "csv": write_csv}
PREVIEW_ROWS = 40


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Run a job and write its result to ``--output``, or print a preview if no output is set."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.WARNING if options.pop("quiet") else logging.INFO)
    try:
        _run(jobs[options.pop("job")], options)
    except (FileNotFoundError, FileExistsError, MissingColumnError) as error:
        raise SystemExit(f"rankflow: {error}") from error


def _run(job: Callable[..., DataFrame], options: dict) -> None:
    spark = build_session(
        f"rankflow {job.__name__}", settings=dict(options.pop("conf"))
    )
    if "source" in options:
        options["source"] = _source(
            spark, options["source"], dict(options.pop("table"))
        )
    output = options["output"]
    writer = WRITERS.get(options.pop("format", None))
    if writer:
        del options["output"]
    result_df = job(spark, **options)
    if not output:
        result_df.show(PREVIEW_ROWS, truncate=100)
    elif writer:
        writer(result_df, output)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rankflow", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace(":func:", "").replace("`", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--quiet",
            action="store_true",
            help="skip the reports and the work they take",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            metavar="KEY=VALUE",
            help="one Spark setting",
        )
        parameters = inspect.signature(job).parameters
        type_hints = typing.get_type_hints(job)
        if "source" in parameters:
            subparser.add_argument(
                "--source",
                metavar="FOLDER",
                help="folder of <table>.parquet or <table>.csv",
            )
            subparser.add_argument(
                "--table",
                action="append",
                default=[],
                type=_table,
                metavar="NAME=PATH",
                help="one input table",
            )
        if "output" not in parameters:
            subparser.add_argument("--output", help="folder to write the result to")
            subparser.add_argument("--format", choices=WRITERS, default="parquet")
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint) or (type_hint,)
    if type_hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif origin is typing.Literal:
        kwargs = {"choices": type_args}
    else:
        kwargs = {"type": type_args[0], "nargs": "+" if origin is Sequence else None}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _setting(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not key or not value:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _table(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in LAYOUTS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a NAME among {', '.join(LAYOUTS)}"
        )
    return name, path


def _source(
    spark: SparkSession, source_dir: str | None, table_paths: dict[str, str]
) -> Source:
    """Resolve the input tables. Explicit paths to a table or its union sources override ``source_dir``."""
    if not source_dir or not table_paths:
        return source_dir or table_paths
    tables = Tables(spark, source_dir)
    table_names = [
        name
        for name in LAYOUTS
        if table_paths.keys().isdisjoint(UNION_SOURCES.get(name, ()))
    ]
    return {
        name: path for name in table_names if (path := tables.path_of(name))
    } | table_paths
