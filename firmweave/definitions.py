"""Each exact job's result, stated a second time in DuckDB SQL.

The statements lie in the ``sql`` folder of the job's package, under the job's name, and read the tables
as views. They document the jobs, and the tests compare both results. In a statement, ``$name`` stands for
the contents of ``name.sql``, in parentheses.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def definition_files() -> dict[str, Path]:
    """Every statement and shared fragment, by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
    }


def get_sql_definition(name: str) -> str:
    """The complete SQL of the given name."""
    return expand_sql(definition_files()[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Fill in every ``$name`` of a statement."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{get_sql_definition(name)})" for name in template.get_identifiers()}
    )
