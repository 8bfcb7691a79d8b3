"""DuckDB reference SQL for the corpus queries, covering the columns that SQL can express."""

from pathlib import Path


def load_sql_statement(name: str) -> str:
    """Read the statement in `sql/<name>.sql`, which expects the source tables as views."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")
