"""Reference implementations of the queries in DuckDB SQL, not tuned for scale. Tests check the Spark plans against them.

Each file under `sql/` is one SELECT over the feeds. Any dependencies on other files are listed on its first line.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")
_USES_PREFIX = "-- uses:"


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def steps(name: str) -> dict[str, str]:
    """Return the SQL for `name` and its transitive dependencies, keyed by name in dependency order."""
    sql = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = (
        sql.splitlines()[0].removeprefix(_USES_PREFIX).split(",")
        if sql.startswith(_USES_PREFIX)
        else []
    )
    return {
        step: query
        for dependency in dependencies
        for step, query in steps(dependency.strip()).items()
    } | {name: sql}


def load_definition(name: str) -> str:
    """Build a self-contained query for `name` with its dependencies as CTEs. It expects views named after the feeds."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{query})" for step, query in steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
