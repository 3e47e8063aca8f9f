"""Reference SQL (DuckDB) stating what the warehouse queries return.

``warehouse_model.sql`` restates staging and the model as common table
expressions over the raw source tables; every other file is one query's final
SELECT over them. Tests run both over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources

MODEL_FILE = "warehouse_model.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The complete DuckDB statement for one query."""
    body = _strip_comments(_read(f"{name}.sql")).strip()
    model = _strip_comments(_read(MODEL_FILE)).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {model},\n{body[5:]}"
    return f"WITH {model}\n{body}"


def oracle_statements() -> dict[str, str]:
    """Every query that has reference SQL, by query name."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and p.name != MODEL_FILE)
    return {n: statement(n) for n in names}
