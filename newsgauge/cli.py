"""Command-line interface. See ``python -m newsgauge --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsgauge import scratch, stages
from newsgauge.plans import (
    collecting,
    ingesting,
    learning,
    monitors,
    reports,
    scoring,
    steps,
    stories,
    upkeep,
)
from newsgauge.session import build_session
from newsgauge.settings import Settings

_QUERY_MODULES = (
    collecting,
    ingesting,
    scoring,
    learning,
    reports,
    stories,
    upkeep,
    monitors,
    steps,
)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the ``plans`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command is list_queries:
        return list_queries()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("newsgauge").setLevel(logging.INFO)
    keep_temp_tables = arguments.pop("keep_work")
    spark = build_session(f"newsgauge {command.__name__}")
    try:
        command(spark, **arguments)
    finally:
        if keep_temp_tables:
            print("Working tables:", *scratch.list_temp_folders())
        else:
            scratch.release(spark)


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in find_queries().items():
        print(f"{name:36} {_get_doc_summary(query)}")


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None
) -> None:
    """Run a built-in query on a data directory."""
    result = find_queries()[query](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


_COMMANDS = {
    "daily": stages.run_daily,
    "collect": stages.collect,
    "ingest": stages.ingest,
    "classify": stages.classify,
    "score": stages.score,
    "monitor": stages.monitor,
    "publish": stages.publish,
    "train": stages.train,
    "calibrate": stages.calibrate,
    "learn-trust": stages.learn_trust,
    "topics": stages.find_topics,
    "rescore": stages.rescore,
    "load-archive": stages.load_archive,
    "apply-outputs": stages.apply_outputs,
    "replay": stages.replay,
    "backfill": stages.backfill,
    "refresh": stages.refresh,
    "repair": stages.repair,
    "export": stages.export,
    "list": list_queries,
    "query": run_query,
}

# Maps each command function parameter to its argparse flag and options.
_ARGUMENTS = {
    "settings": (
        "settings",
        {"type": Settings.from_file, "help": "a TOML file of settings"},
    ),
    "follow": (
        "--follow",
        {"action": "store_true", "help": "keep running as a service"},
    ),
    "today": (
        "--today",
        {"action": "store_true", "help": "read only the current UTC day"},
    ),
    "name": ("name", {"choices": stages.MONITORS}),
    "feed": (
        "--feed",
        {"help": "a folder of scored posts or of model outputs to stream"},
    ),
    "source": ("source", {"help": "the Parquet file or folder to read"}),
    "target": ("target", {"help": "the folder to write to"}),
    "days": (
        "--days",
        {"nargs": "+", "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    ),
    "query": (
        "query",
        {"choices": find_queries(), "metavar": "query", "help": "see `list`"},
    ),
    "data_dir": ("data_dir", {"help": "a folder of input tables"}),
    "output": ("--output", {"help": "a new folder to write the result to"}),
    "spark": (
        "--keep-work",
        {"action": "store_true", "help": "keep the run's working tables"},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsgauge")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(function),
            description=_get_doc_summary(function),
        )
        subparser.set_defaults(command=function)
        for parameter in inspect.signature(function).parameters:
            flag, options = _ARGUMENTS[parameter]
            subparser.add_argument(flag, **options)
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
