"""SQL statements (DuckDB dialect) of what each query returns, over the input
tables registered as views under their own names.

Each ``<query>.sql`` file is one statement. Files starting with ``_`` are shared
common table expressions that a statement pulls in with ``{name}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def fragments() -> dict[str, str]:
    """Shared common table expressions, by name."""
    return {p.stem.lstrip("_"): p.read_text().strip() for p in _HERE.glob("_*.sql")}


def oracle_queries() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` for every query with an expected-result statement."""
    shared = fragments()
    out = {}
    for path in sorted(_HERE.glob("[!_]*.sql")):
        text = path.read_text()
        for name, body in shared.items():
            text = text.replace("{" + name + "}", body)
        out[path.stem] = text.strip()
    return out
