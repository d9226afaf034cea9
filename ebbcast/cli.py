"""Run any job from the command line, locally or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from ebbcast import plans
from ebbcast.session import cluster_session, get_local_session

Jobs = dict[str, Callable[..., DataFrame]]

# If omitted, these default to scratch storage, which is deleted on exit in local mode.
_PERSISTENT_DIR_OPTIONS = ("model_dir", "output_dir")


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def available_jobs() -> Jobs:
    """Discover the ledger, request and feed jobs in ``plans``."""
    modules = (
        import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
        if not module_info.name.endswith("_sql")
    )
    return collect_jobs(*modules)


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ebbcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.split("\n")[0], description=doc
        )
        _, *params = inspect.signature(job).parameters.values()
        paths = [param for param in params if param.kind is param.POSITIONAL_OR_KEYWORD]
        for path in paths:
            subparser.add_argument("paths", action="append", metavar=path.name)
        subparser.add_argument(
            "--set",
            dest="options",
            action="append",
            default=[],
            type=_option,
            metavar="NAME=VALUE",
            help=f"options: {', '.join(param.name for param in params[len(paths) :]) or 'none'}",
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine, with so many cores"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="save the result in a new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job named on the command line, and save its result or show the first rows."""
    jobs = jobs or available_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.options)
    try:
        inspect.signature(job).bind(None, *args.paths, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    for dir_option in _PERSISTENT_DIR_OPTIONS:
        if dir_option in (job.__kwdefaults__ or {}) and not options.get(dir_option):
            parser.error(
                f"{args.job} stores what it makes. Say where: --set {dir_option}=DIR"
            )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ebbcast").setLevel(logging.INFO)
    spark = get_local_session(args.cores) if args.cores else cluster_session()
    result = job(spark, *args.paths, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
