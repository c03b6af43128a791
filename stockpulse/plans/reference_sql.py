"""Reference statements of the reports in DuckDB SQL.

Each report in :mod:`stockpulse.plans.jobs` that has an exact answer also has
a plain-SQL statement of that answer in ``sql/<report>.sql``, written
independently of the Spark code (dense ledger, literal joins). Tests run both
over the same staging tables and compare the rows. The statements expect the
six staging tables as views named ``raw_*``.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "warehouse_views.sql"


def _read(name: str) -> str:
    return resources.files("stockpulse.plans").joinpath("sql", name).read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Reports that have a reference statement."""
    folder = resources.files("stockpulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != _PRELUDE)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for report ``name``."""
    return "WITH\n" + _read(_PRELUDE).rstrip() + "\n" + _read(f"{name}.sql")


def reference_queries() -> dict[str, str]:
    """All reference statements by report name."""
    return {name: reference_sql(name) for name in reference_names()}
