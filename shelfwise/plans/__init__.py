"""Plans: the marts, staging tables, diagnostics, KPIs, quality suite and jobs."""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).resolve().parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _raw_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, over views named
    after the star-schema tables.  Used to test the Spark plans.

    A file may declare ``-- uses: other, ...``; each named query is then
    prepended as a common table expression of that name.
    """
    return compose_sql(_raw_sql(name))


def compose_sql(body: str) -> str:
    """Prepend the queries a SQL text declares with ``-- uses:`` as common
    table expressions (recursively)."""
    used = [u.strip() for m in _USES.findall(body) for u in m.split(",") if u.strip()]
    if not used:
        return body
    ctes = []
    for dep in used:
        dep_sql = reference_sql(dep).strip().rstrip(";")
        ctes.append(f"{dep} AS (\n{dep_sql}\n)")
    stripped = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).strip()
    if stripped[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + stripped[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + stripped


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
