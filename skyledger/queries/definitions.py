"""Reference SQL statements, in DuckDB's dialect, that define the expected query results."""

import re
from importlib.resources import files

_SQL_FOLDER = files("skyledger.queries") / "sql"


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, a query on an export's tables, expanding each ``{{other}}`` into that subquery."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
