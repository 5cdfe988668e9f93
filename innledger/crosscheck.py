"""Reference SQL for cross-checking query results on a second engine.

Each package stores its statements in its ``sql`` directory. They use the DuckDB dialect and read
views named after an extract's tables. A ``-- uses: a, b`` line includes other files as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by file stem, with their dependencies inlined as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_by_name = {
        file.stem: file.read_text()
        for root in search_dirs
        for file in root.rglob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_deps(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})" for dep in resolve_deps(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_statement(name) for name in sql_by_name}
