"""Reference SQL for DuckDB, used to test the Spark queries.

Each ``sql/NAME.sql`` file states what query NAME returns, over the input tables
registered as views under their own names. Bodies may read three shared relations,
prepended as CTEs: ``t`` (the clean trip table), ``s`` (clean trips tagged with their
segments), ``top`` (the ten most frequent routes), and ``nb`` / ``pk`` (clean trips with
the training rows of the two date splits marked).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SQL_DIRS = [SQL_DIR] + [Path(__file__).resolve().parents[1] / sub / "sql" for sub in ("sources", "streaming")]
SHARED = ["clean_trips", "segments", "top_routes", "train_rows_notebook", "train_rows_package"]
ALIASES = {"clean_trips": "t", "segments": "s", "top_routes": "top", "train_rows_notebook": "nb",
           "train_rows_package": "pk"}
DEPENDS = {name: ["clean_trips"] for name in SHARED[1:]}


def _read(name: str) -> str:
    return _strip((SQL_DIR / f"{name}.sql").read_text())


def _strip(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _uses(body: str, alias: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{alias}\b", body) is not None


def compose(body: str) -> str:
    """Prepend the shared relations a query body reads."""
    needed: list[str] = []

    def need(name: str) -> None:
        for dep in DEPENDS.get(name, []):
            need(dep)
        if name not in needed:
            needed.append(name)

    for name in SHARED:
        if _uses(body, ALIASES[name]):
            need(name)
    if not needed:
        return body
    ctes = ", ".join(f"{ALIASES[n]} AS ({_read(n)})" for n in needed)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes}, {body[4:].lstrip()}"
    return f"WITH {ctes} {body}"


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    out = {}
    for folder in SQL_DIRS:
        for path in sorted(folder.glob("*.sql")):
            if path.stem in SHARED:
                continue
            out[path.stem] = compose(_strip(path.read_text()))
    return out
