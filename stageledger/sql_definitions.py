"""Assemble the reference SQL for each result into statements that DuckDB can run against the input tables.

Each `.sql` file is located next to the code it specifies and is named after the result it computes. It can reference
input tables and other definitions by name. The SQL favors clarity over performance, and the tests validate the Spark
jobs against it.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlDefinitions:
    """Registry of the SQL definitions in this package and in any `extra_folders`."""

    def __init__(self, *extra_folders: Path):
        files = (
            file
            for folder in (Path(__file__).parent, *extra_folders)
            for file in folder.rglob("*.sql")
        )
        self._texts = {
            file.stem: file.read_text(encoding="utf-8").strip() for file in files
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            dependencies[current] = sorted(
                self._texts.keys()
                & _TABLE_REFERENCE_PATTERN.findall(self._texts[current])
            )
            pending += [
                dependency
                for dependency in dependencies[current]
                if dependency not in dependencies
            ]
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]}\n)"
            for cte in TopologicalSorter(dependencies).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
