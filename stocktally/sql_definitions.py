"""Reference DuckDB SQL for each query, used by the tests to validate the Spark jobs.

Each definition is stored in the ``sql`` folder next to its query and favors readability over
scalability. A ``-- uses: a, b`` line declares dependencies on other definitions, which are included as CTEs.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

LIBRARY_ROOT = Path(__file__).parent


def load_definitions(root: Path = LIBRARY_ROOT) -> dict[str, str]:
    """Load the SQL definitions from the packages under ``root``, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def statement(name: str, definitions: Mapping[str, str] | None = None) -> str:
    """Build a complete SQL statement for a definition, with its transitive dependencies as CTEs."""
    definitions = load_definitions() if definitions is None else definitions
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", definitions[cte_name], re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{definitions[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
