"""Reference SQL of the queries, for checking them with an independent engine.

Each ``plans/sql/<query>.sql`` file states one query's result in DuckDB SQL over
the raw feed tables (registered as views under their table names).  A file's
header names the shared ``WITH`` fragments it needs (``-- uses: silver gold``
for ``_silver.sql`` and ``_gold.sql``) and the columns that hold the run time
and so cannot match (``-- runtime: silver_loaded_at``).
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources


@dataclass(frozen=True)
class ReferenceSql:
    sql: str
    runtime_columns: tuple[str, ...]


def _folder():
    return resources.files("incident_lakehouse.plans") / "sql"


def reference_sql() -> dict[str, ReferenceSql]:
    """Query name -> complete DuckDB SQL and the run-time columns to ignore."""
    folder = _folder()
    fragments = {p.name[1:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir()
                 if p.name.startswith("_") and p.name.endswith(".sql")}
    out = {}
    for p in sorted(folder.iterdir(), key=lambda p: p.name):
        if p.name.startswith("_") or not p.name.endswith(".sql"):
            continue
        lines = p.read_text(encoding="utf-8").splitlines()
        uses: list[str] = []
        runtime: tuple[str, ...] = ()
        while lines and lines[0].startswith("--"):
            head = lines.pop(0)
            if head.startswith("-- uses:"):
                uses = head[len("-- uses:"):].split()
            elif head.startswith("-- runtime:"):
                runtime = tuple(head[len("-- runtime:"):].split())
        body = "\n".join(lines)
        prefix = ",\n".join(fragments[n].strip().rstrip(",") for n in uses)
        out[p.name[:-4]] = ReferenceSql(("WITH " + prefix + "\n" + body) if prefix else body, runtime)
    return out


def oracle_queries() -> dict[str, str]:
    """SQL of the queries whose every column can be compared exactly."""
    return {name: ref.sql for name, ref in reference_sql().items() if not ref.runtime_columns}
