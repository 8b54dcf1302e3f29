"""Reference SQL statements (DuckDB dialect) that define the expected output of the jobs.

Each package keeps its statements in a `sql` directory. They favor readability over performance, and the
tests validate the Spark jobs against them. No job runs them, and they are excluded from the built package.
A statement references input tables by name and declares its dependencies on other statements in a line
starting with `-- uses:`. An entry `a as b` substitutes statement `a` for input table `b` in all
subsequent entries.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> dict[str, str]:
    statement, ctes = _load_sql_statements()[name], {}
    for entry in (
        entry
        for line in _USES_DIRECTIVE_PATTERN.findall(statement)
        for entry in line.split(", ")
    ):
        dependency, _, replaced_table = entry.partition(" as ")
        ctes |= _resolve_dependencies(dependency)
        if replaced_table:
            ctes[replaced_table] = f"SELECT * FROM {dependency}\n"
    return ctes | {name: statement}


def has_sql_definition(name: str) -> bool:
    """Return whether the job `name` has a reference SQL definition."""
    return name in _load_sql_statements()


def build_definition_query(name: str) -> str:
    """Build a single query over the input tables for statement `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statement})"
        for cte_name, statement in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
