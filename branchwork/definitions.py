"""Reference SQL definitions of each job's output.

The files in the ``sql`` directories target DuckDB, favour clarity over scalability, and use the jobs' default
parameters. Tests compare each job against its definition. A ``{name}`` placeholder expands to another definition.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    return re.sub(
        r"\{(\w+)\}",
        lambda match: load_sql_definition(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
