"""Reference DuckDB SQL queries over the input tables, used by tests to verify job output.

Each file is named after its job. A ``-- uses: a, b`` directive includes views from the ``shared`` folder.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _with_shared_views(path: Path) -> str:
    query = path.read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not uses_match:
        return query
    ctes = [
        f"{name} AS (\n{load_shared_view(name)})" for name in uses_match[1].split(", ")
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n"


def load_shared_view(name: str) -> str:
    """Load a shared view's SQL, with its dependencies inlined as CTEs."""
    return _with_shared_views(_SQL_DIR / "shared" / f"{name}.sql")


def load_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """Load the SQL statements in ``folder``, keyed by job name, with shared views inlined as CTEs."""
    return {
        path.stem: _with_shared_views(path) for path in sorted(folder.glob("*.sql"))
    }
