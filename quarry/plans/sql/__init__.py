"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for the result it computes. The test suite runs them over
the same tables, registered as views under their table names, and compares
the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of reference statement ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the bundled reference statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
