"""Load the DuckDB reference queries in the ``sql`` folders, which specify the output of the corresponding jobs.

They serve as an independent check and are never run by a job. Their timestamps are timezone-naive UTC.
"""

import re
from pathlib import Path

from jobmill.functions.text import WHITE_SPACE

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those only used as CTEs in other statements."""
    return sorted(_SQL_FILES)


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for relation in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if relation in _SQL_FILES:
            dependencies |= _load_with_dependencies(relation)
    return dependencies | {name: sql.replace("{blanks}", WHITE_SPACE)}


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with the statement's dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
