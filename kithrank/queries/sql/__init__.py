"""Independent reference implementations of the queries in DuckDB SQL over the input tables.

A SQL file can select from another by name. The comment directive "Reads A in place of B" replaces references
to table B with statement A in that file and all of its dependencies.
"""

import re
from importlib.resources import files

_SUFFIX = ".sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")
_TABLE_OVERRIDE_PATTERN = re.compile(
    r"^-- Reads (\w+) in place of (\w+)\.$", re.MULTILINE
)


def names() -> set[str]:
    """Return the names of all available SQL statements."""
    return {
        file.name.removesuffix(_SUFFIX)
        for file in files(__name__).iterdir()
        if file.name.endswith(_SUFFIX)
    }


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as common table expressions."""
    statement_names, cte_aliases = names(), {}

    def resolve(source: str, overrides: dict[str, str]) -> str:
        if source in overrides or source not in statement_names:
            return overrides.get(source, source)
        sql = files(__name__).joinpath(source + _SUFFIX).read_text(encoding="utf-8")
        scoped_overrides = overrides | {
            table: resolve(replacement, overrides)
            for replacement, table in _TABLE_OVERRIDE_PATTERN.findall(sql)
        }
        resolved_sql = _TABLE_REFERENCE_PATTERN.sub(
            lambda match: resolve(match.group(), scoped_overrides), sql
        )
        return cte_aliases.setdefault(resolved_sql, f"{source}_{len(cte_aliases)}")

    root_alias = resolve(name, {})
    ctes = ",\n".join(f"{alias} AS (\n{sql})" for sql, alias in cte_aliases.items())
    return f"WITH {ctes}\nSELECT * FROM {root_alias}"
