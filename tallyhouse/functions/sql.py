"""Quote identifiers and literals for expressions that are simpler to write in SQL."""

from collections.abc import Iterable


def quoted(column: str) -> str:
    """Quote a column name, allowing reserved words and special characters."""
    return "`" + column.replace("`", "``") + "`"


def format_column_list(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
