"""Reference SQL definitions of the reports.

The ``sql`` folder next to a report's code contains a short, unoptimised query for its result in DuckDB's
dialect. Analysts can read it as the definition, and the tests validate the Spark implementation against it.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions(*extra_folders: Path) -> dict[str, str]:
    """Return self-contained SQL queries by name, inlining the files listed in ``-- uses:`` lines as CTEs."""
    folders = [Path(__file__).parent, *extra_folders]
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def resolve_query(name: str) -> str:
        dependencies = [
            dep
            for line in _USES_PATTERN.findall(queries[name])
            for dep in line.split(", ")
        ]
        if not dependencies:
            return queries[name]
        ctes = ",\n".join(f"{dep} AS (\n{resolve_query(dep)})" for dep in dependencies)
        return f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})\n"

    return {name: resolve_query(name) for name in sorted(queries)}
