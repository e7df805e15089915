"""Reference SQL kept beside each report as ``<report>.sql``.

Each file states what its report returns in plain SQL over the raw tables (registered as
views under their own names). The test suite runs these with DuckDB and compares them
with the Spark reports.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(subject: str, name: str) -> str:
    """The SQL text of report ``name`` in subject package ``subject``."""
    return resources.files(f"tallyframe.plans.{subject}").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available(subject: str) -> list[str]:
    folder = resources.files(f"tallyframe.plans.{subject}")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
