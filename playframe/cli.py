"""Command-line interface: `playframe <job> <data_dir> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import PySparkException

from playframe.catalog import JOBS
from playframe.session import build_session
from playframe.sources.files import import_response_files
from playframe.storage.parquet import write_table

_COMMANDS = JOBS | {"import_response_files": import_response_files}

_OPTION_HELP = {
    "all_columns": "also decode the payload columns that are not declared",
    "blocks": "number of parts into which the solver divides players and contexts",
    "clusters": "number of styles",
    "compact": "afterwards, fold the stored changes into one snapshot",
    "count": "number of games or neighbours to take",
    "dimensions": "length of each vector",
    "endpoint": "endpoint whose responses are listed",
    "every": "keep running, and look for new files at this interval, such as '1 minute'",
    "first_year": "first season, by the year it starts in",
    "game_ids": "Parquet table whose column game_id lists the games to take",
    "iterations": "number of times that scores are passed on",
    "last_year": "last season, by the year it starts in",
    "length": "number of plays in a sequence",
    "matching": "regular expression for whole column names",
    "min_mentions": "leave out players who are named in fewer plays",
    "min_points": "fewest points that make a run",
    "min_share": "smallest share of all sequences that is reported",
    "output": "folder for what the job stores; without it, nothing outlives the run",
    "penalty": "how strongly effects are pulled towards 0, in possessions",
    "places": "number of places in each ranking",
    "player_ids": "Parquet table whose column player_id lists the players to take",
    "probes": "cells of the index that are searched first for a player, to narrow the search of the rest",
    "reach": "part of the possible distance within which cells are searched; 1 is exact",
    "seasons_per_step": "seasons written at a time; a stop loses at most one step",
    "span": "number of earlier games that count",
    "strict": "fail on malformed data instead of passing over it",
}


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a command-line option for each keyword-only parameter of a job."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        help_text = _OPTION_HELP[name]
        default = parameter.default
        if isinstance(default, bool):
            subparser.add_argument(flag, action="store_true", help=help_text)
        elif default is None:
            subparser.add_argument(flag, help=help_text)
        else:
            subparser.add_argument(
                flag,
                type=type(default),
                default=default,
                help=f"{help_text} (default {default})",
            )


def build_parser(jobs: Mapping[str, Callable] = _COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="playframe", description="Run a job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("data_dir", help="folder that holds the input")
        subparser.add_argument(
            "--cores", help="run on this machine with so many cores, or * for all"
        )
        subparser.add_argument(
            "--result", help="write the rows that the job returns to this new folder"
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = _COMMANDS
) -> None:
    """Run the job specified in `argv` and show the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, data_dir, cores, result_path = (
        options.pop(name) for name in ("job", "data_dir", "cores", "result")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playframe").setLevel(logging.INFO)
    try:
        result = jobs[job_name](build_session(cores), data_dir, **options)
        if result_path:
            result = write_table(result, result_path)
        result.show()
    except (PySparkException, FileExistsError) as error:
        raise SystemExit(f"{job_name} failed: {error}") from error
