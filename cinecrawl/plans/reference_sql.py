"""Reference SQL for DuckDB over the input tables (registered as views under their names).

Each job that can be stated directly in SQL over the input tables has a
``sql/<job>.sql`` file here; tests compare the job with it. ``{classified_pages}``
inside a file expands to the page classification subquery.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    if "{classified_pages}" in text:
        text = text.replace("{classified_pages}", (SQL_DIR / "classified_pages.sql").read_text().strip())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "classified_pages")
