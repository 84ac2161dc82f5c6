"""Reference SQL for the jobs, one ``.sql`` file per query beside the job code.

Each file states a job's result in DuckDB SQL over the input tables,
registered as views under their own names.  The tests compare every job
that has one with its SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    found = {}
    folder = resources.files("strata.jobs").joinpath("sql")
    if not folder.is_dir():
        return found
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found
