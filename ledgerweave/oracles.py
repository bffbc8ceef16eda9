"""DuckDB SQL stating what some jobs return, over the landed tables registered as views.

These are independent statements of the results, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent / "sql"


def _load() -> dict[str, str]:
    out = {}
    if _DIR.is_dir():
        for p in sorted(_DIR.glob("*.sql")):
            out[p.stem] = p.read_text()
    return out


ORACLE_SQL: dict[str, str] = _load()
