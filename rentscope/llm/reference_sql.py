"""Brute-force reference implementations of selected queries in plain DuckDB SQL."""

from importlib.resources import files


def load_corpus_statements() -> dict[str, str]:
    """Load the statements in ``sql/<query>.sql``, keyed by query name."""
    entries = sorted(
        (files("rentscope.llm") / "sql").iterdir(), key=lambda entry: entry.name
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }
