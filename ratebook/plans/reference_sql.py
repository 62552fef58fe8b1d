"""Reference SQL (DuckDB dialect) stating what several queries return, kept beside the
plans as an independent check of them.  Each file reads the book's tables by name."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("ratebook.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("ratebook.plans").joinpath("sql", f"{name}.sql").read_text()
