"""Reference SQL statements for the jobs' expected output, used to cross-check them with DuckDB.

Each statement is a file in the ``sql`` folder next to its job. Its first line can be one of these directives:

``-- needs: a, b``
    Depend on the statements ``a`` and ``b``, which are read as tables.
``-- rerun: a with t = b, u = c``
    Run the statement ``a`` with the input tables ``t`` and ``u`` replaced by the statements ``b`` and ``c``.
"""

from __future__ import annotations

import re
from pathlib import Path

_NEEDS_PATTERN = re.compile(r"-- needs: (.+)")
_RERUN_PATTERN = re.compile(r"-- rerun: (\w+) with ")


def find_statement_files(*extra_roots: Path) -> dict[str, Path]:
    """Map statement names to their SQL files, searching the library and any extra folders."""
    return {
        path.stem: path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.rglob("*.sql")
    }


def load_statement(name: str, *extra_roots: Path) -> str:
    """Return the named statement with its dependencies prepended as common table expressions."""
    return _assemble_query(name, find_statement_files(*extra_roots), {})


def _assemble_query(name: str, files: dict[str, Path], ctes: dict[str, str]) -> str:
    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = files[cte_name].read_text(encoding="utf-8")
        if needs_match := _NEEDS_PATTERN.match(sql):
            for dependency in needs_match[1].split(", "):
                add_cte(dependency)
        elif rerun_match := _RERUN_PATTERN.match(sql):
            overrides = dict(re.findall(r"(\w+) = (\w+)", sql))
            for dependency in overrides.values():
                add_cte(dependency)
            sql = _assemble_query(
                rerun_match[1],
                files,
                {table: f"FROM {source}\n" for table, source in overrides.items()},
            )
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {name}\n"
