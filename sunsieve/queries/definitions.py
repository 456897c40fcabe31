"""Reference definitions of each query, written in DuckDB SQL over the same tables.

The statements in ``sql/`` are simple and not designed to scale. They document the results, and the
tests compare the Spark code against them. ``${name}`` expands to the statement in ``name.sql``.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_definition(name: str, *search_folders: Path) -> str:
    """Load the named statement and expand its references, checking ``search_folders`` first."""
    paths = [folder / f"{name}.sql" for folder in (*search_folders, SQL_FOLDER)]
    sql = next((path for path in paths if path.exists()), paths[-1]).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql_definition(match[1], *search_folders)})",
        sql,
    )
