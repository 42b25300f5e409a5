"""Whole jobs over landed tables: each function takes a session and a data folder."""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, over views named as the tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def sql_texts() -> dict[str, str]:
    """Every query's DuckDB SQL, by query name."""
    folder = resources.files(__package__).joinpath("sql")
    return {f.name.removesuffix(".sql"): f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
