"""The command line: ``python -m shelfdrift JOB DATA_DIR [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from shelfdrift.catalog import JOBS, MAINTENANCE_JOBS
from shelfdrift.extraction import PageSpec
from shelfdrift.profiles import ALL_PROFILES
from shelfdrift.session import get_session
from shelfdrift.sources.workspace import one_run


def page_spec(path: str) -> PageSpec:
    """Read selectors from a JSON file."""
    try:
        return PageSpec.from_config(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_COMMANDS = JOBS | MAINTENANCE_JOBS
# What a command's first parameter after the session stands for.
_POSITIONAL_ARG_HELP = {
    "data_dir": "folder that holds the input tables",
    "output_dir": "folder that holds the stored tables",
    "sheet": "CSV file, or folder of such files",
}
# A job offers the options that are among its parameters.
_OPTIONS = {
    "output_dir": {
        "required": True,
        "help": "folder for stored tables; reuse it to continue",
    },
    "profiles": {
        "nargs": "+",
        "choices": ALL_PROFILES,
        "help": "kinds of shop to process",
    },
    "against_stored": {
        "action": "store_true",
        "help": "compare with the stored snapshots",
    },
    "since": {"type": date.fromisoformat, "help": "first run date to redo"},
    "until": {"type": date.fromisoformat, "help": "last date to cover"},
    "arrivals": {"help": "folder in which new Parquet files land"},
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "spec": {"type": page_spec, "help": "JSON file with the site's selectors"},
}


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, described by the job's docstring."""
    parser = argparse.ArgumentParser(prog="shelfdrift", description="Run one job.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _COMMANDS.items():
        about = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=about.splitlines()[0], description=about
        )
        _, subject, *options = inspect.signature(job).parameters
        command.add_argument(subject, help=_POSITIONAL_ARG_HELP[subject])
        command.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        for option in options:
            flag = "--" + option.replace("_", "-")
            command.add_argument(flag, default=argparse.SUPPRESS, **_OPTIONS[option])
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a job, and write its result or show its first rows."""
    options = vars(build_parser().parse_args(arguments))
    job = _COMMANDS[options.pop("job")]
    destination = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfdrift").setLevel(logging.INFO)
    with one_run():
        result = job(get_session(), **options)
        if destination:
            result.write.parquet(destination)
        else:
            result.show(truncate=40)
