"""Command-line entry point: `python -m playframe.llm <job> <data folder>`."""

from playframe.catalog import discover_jobs
from playframe.cli import main
from playframe.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
