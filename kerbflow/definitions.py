"""Reference implementations of each query in plain DuckDB SQL.

The statements live in the `sql` directory next to the code they describe. They are brute-force
versions written for clarity rather than scale, and the tests validate the Spark jobs against them.
Each statement declares its dependencies in a `-- uses:` comment.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order."""
    uses_lines = re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    direct_deps = [dep for line in uses_lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def build_sql(name: str) -> str:
    """Build self-contained SQL for `name` that reads from views named after the input tables."""
    statements = _load_statements()
    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
        if ctes
        else statements[name]
    )
