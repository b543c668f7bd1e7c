"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory. They are written for clarity, not speed, and the
tests compare the Spark jobs against them. ``$name`` expands to the contents of ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def render_sql(name: str) -> str:
    """Return the named SQL statement with all placeholders expanded recursively."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: render_sql(ref) for ref in template.get_identifiers()}
    )
