"""Reference SQL queries that define the plans' expected output. The tests run them on DuckDB.

The queries in `sql/` favour readability over performance, and share no code with the plans. A query
can reference another as a table with `$name`. Columns whose values a plan leaves unspecified, such as
generated ids, are omitted.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def list_spec_names() -> list[str]:
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def load_spec_sql(name: str) -> str:
    """Return the SQL for spec `name`, with its dependencies inlined as subqueries."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"({load_spec_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
