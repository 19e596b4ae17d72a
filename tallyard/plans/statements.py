"""Reference queries in DuckDB SQL that the tests compare job results against.

Each query is stored next to its job as ``<name>.sql``. A ``-- include <fragment>`` line is replaced with the
contents of ``_<fragment>.sql``, a common table expression (CTE) shared by several queries.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def result_statements(folder: Path = _PLANS_DIR) -> dict[str, str]:
    """Load the queries in the packages directly under ``folder``, keyed by name and with includes expanded."""
    fragments = {
        path.stem[1:]: path.read_text("utf-8") for path in _PLANS_DIR.glob("*/_*.sql")
    }

    def expand_includes(sql: str) -> str:
        return re.sub(
            r"^-- include (\w+)\n",
            lambda m: expand_includes(fragments[m[1]]),
            sql,
            flags=re.MULTILINE,
        )

    def load_query(path: Path) -> str:
        # Every fragment ends in a comma, which must be removed from the last CTE before the main query.
        return expand_includes(path.read_text("utf-8")).replace(
            "),\nSELECT", ")\nSELECT"
        )

    return {path.stem: load_query(path) for path in sorted(folder.glob("*/[!_]*.sql"))}
