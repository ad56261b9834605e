"""Access to the SQL statements kept beside each query's code.

Each ``<package>/sql/<query>.sql`` states in DuckDB SQL what the query of the same name returns,
over views named after the batch tables. Tests run it next to the Spark job and compare.
"""

from __future__ import annotations

import re
from importlib import resources

INCLUDE = re.compile(r"^-- include (\w+)\n", re.MULTILINE)

SQL_PACKAGES = ("orderlens.plans", "orderlens.operators", "orderlens.models", "orderlens.streaming")


def with_includes(sql: str) -> str:
    """Put the shared statement parts in that ``-- include <name>`` lines ask for."""
    shared = resources.files("orderlens.plans") / "sql" / "shared"
    return INCLUDE.sub(lambda m: (shared / f"{m[1]}.sql").read_text(encoding="utf-8"), sql)


def expected_sql(name: str) -> str | None:
    """The SQL text for query ``name``, or None when no package holds one."""
    for pkg in SQL_PACKAGES:
        f = resources.files(pkg) / "sql" / f"{name}.sql"
        if f.is_file():
            return with_includes(f.read_text(encoding="utf-8"))
    return None


def all_expected_sql() -> dict[str, str]:
    """Every query name with expected SQL, mapped to its text."""
    out: dict[str, str] = {}
    for pkg in SQL_PACKAGES:
        folder = resources.files(pkg) / "sql"
        if not folder.is_dir():
            continue
        for f in sorted(folder.iterdir(), key=lambda p: p.name):
            if f.name.endswith(".sql"):
                out[f.name[: -len(".sql")]] = with_includes(f.read_text(encoding="utf-8"))
    return out
