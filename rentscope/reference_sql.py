"""Reference implementations of the jobs in plain SQL for DuckDB.

Each job's statement is in ``sql/<job>.sql`` next to its module. The statements favour obvious
correctness over performance, and the tests compare each job's output with its reference.
``{{name}}`` includes the shared fragment ``plans/sql/shared/<name>.sql``.
"""

import re
from importlib.resources import files

_PACKAGES = ("rentscope.plans", "rentscope.streaming")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def _expand_includes(sql: str) -> str:
    shared_dir = files("rentscope.plans") / "sql" / "shared"
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(
            (shared_dir / f"{match[1]}.sql").read_text("utf-8")
        ),
        sql,
    )


def load_reference_statements() -> dict[str, str]:
    """Return all reference statements with their includes expanded, keyed by job name."""
    return {
        entry.name.removesuffix(".sql"): _expand_includes(entry.read_text("utf-8"))
        for package in _PACKAGES
        for entry in sorted(
            (files(package) / "sql").iterdir(), key=lambda entry: entry.name
        )
        if entry.name.endswith(".sql")
    }
