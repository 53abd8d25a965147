"""DuckDB statements of some job results, kept beside the jobs as independent cross-checks.

Each ``.sql`` file in ``feira/plans/sql`` states what one job returns, over the raw tables
registered as views under their own names.  ``{name}`` placeholders include another file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    parts = {}
    for path in SQL_DIR.glob("*.sql"):
        key = path.stem
        if "{" + key + "}" in text:
            parts[key] = load(key)
    for key, sub in parts.items():
        text = text.replace("{" + key + "}", _strip_comments(sub))
    return text


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
