"""DuckDB statements of what the named queries return, used to test them.

Each ``<query>.sql`` file computes the query's rows over views named after
the log tables.  They state results, not plans: they run on one machine and
are only meant for small test tables.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The statement for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all_sql() -> dict[str, str]:
    """Every statement in this folder, by query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
