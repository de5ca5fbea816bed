"""Reference SQL, in the DuckDB dialect, that defines the expected result of each named query."""

import re
from importlib.resources import files

_SQL_DIR = files("quotemill.plans") / "sql"


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Load ``sql/<name>.sql``, replacing each ``{{other}}`` placeholder with that file's SQL as a subquery."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({load_definition(match[1])})", sql)
