"""Reference SQL statements that define each query's result over views of the sources."""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the query `name` has a reference SQL statement."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load `<name>.sql`, replacing each `$other` placeholder with that statement as a subquery."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        key: f"(\n{load_statement(key)})" for key in template.get_identifiers()
    }
    return template.substitute(subqueries)
