"""Reference SQL definitions in DuckDB's dialect, stored alongside the queries.

They specify each query's expected output without optimizing for scale, and the tests compare the
Spark jobs against them. Each file is named after what it computes and can declare dependencies
in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the ``.sql`` files in the library and any extra directories, keyed by name."""

    def __init__(self, *extra_dirs: Path) -> None:
        search_dirs = [Path(__file__).parent, *extra_dirs]
        self._files = {
            path.stem: path for root in search_dirs for path in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained SQL statement over the input tables.

        ``-- uses: a, b`` prepends ``a``, ``b`` and their transitive dependencies as CTEs.
        ``{{c}}`` inlines the full statement for ``c`` instead, so that it reads any table that
        the enclosing statement has redefined.
        """
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        body = ctes.pop(name)
        if not ctes:
            return body
        cte_sql = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        sql = self._files[name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    self._gather(dependency, ctes)
        ctes[name] = re.sub(
            r"\{\{(\w+)\}\}", lambda match: self.statement(match[1]), sql
        )
