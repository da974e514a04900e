"""Reference SQL that states what an analysis returns, for checking it.

Each ``.sql`` file beside the operator or plan it describes is plain SQL over
three views named after the source tables (``reports``,
``report_vaccines``, ``report_symptoms``).  It computes the same rows as the
Spark job of the same name by brute force: whole-group string
concatenation, correlated subqueries and global sorts, which a single
machine handles on small tables.  Tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE / "plans" / "sql", _HERE / "operators" / "sql")


def names() -> list[str]:
    """Names of the analyses that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def sql_for(name: str) -> str:
    """The reference SQL of analysis ``name``."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
