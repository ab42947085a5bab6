"""Independent DuckDB SQL implementations of the queries, used as a reference in tests.

Statements refer to input tables by name and can include another SQL file here as ``$name``.
"""

from importlib import resources
from string import Template


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements in this package."""
    files = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in files if name.endswith(".sql"))


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its includes."""
    template = Template(
        resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )
    return template.substitute(
        {ref: load_statement(ref) for ref in template.get_identifiers()}
    )
