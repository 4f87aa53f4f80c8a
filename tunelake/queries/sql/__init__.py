"""Reference DuckDB SQL for the queries, used to independently verify the Spark implementations.

A statement can reference another statement by writing its name in braces.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_STATEMENT_REF_PATTERN = re.compile(r"\{([a-z_]+)\}")


def list_statement_names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def _text(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def load_statement(name: str) -> str:
    """Load a statement with its dependencies inlined as CTEs. The SQL expects views named after the input tables."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _STATEMENT_REF_PATTERN.findall(_text(current))
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    cte_bodies = {
        cte: _STATEMENT_REF_PATTERN.sub(r"\1", _text(cte))
        for cte in TopologicalSorter(dependencies).static_order()
    }
    cte_definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{body})" for cte, body in cte_bodies.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
