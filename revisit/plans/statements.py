"""Reference DuckDB SQL statements stored alongside the queries.

Each statement defines a query's expected result, favouring clarity over scalability. The tests
compare each query with its statement. A ``-- uses:`` line lists a statement's dependencies.
"""

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Build a self-contained statement over the warehouse tables, with dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{STATEMENTS[cte_name].read_text()})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    lines = _USES_PATTERN.findall(STATEMENTS[name].read_text())
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
