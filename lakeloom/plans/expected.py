"""Reference implementations of the queries in DuckDB SQL, used as an independent check on the Spark code.

Each statement is a `.sql` file alongside its query. It reads the extract tables by name and may use the shared
definitions in `views.sql`.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def load_statements(sql_dir: Path = _FOLDER) -> dict[str, str]:
    """Load each `<area>/<query>.sql` under `sql_dir` as a self-contained statement, keyed by query name."""
    return {
        file.stem: with_views(file.read_text("utf-8"))
        for file in sorted(sql_dir.glob("*/*.sql"))
    }


def with_views(query: str) -> str:
    """Prepend the shared views that a query depends on, directly or transitively, as CTEs."""
    views = re.findall(
        r"^CREATE VIEW (\w+) AS\n(.*?);$",
        (_FOLDER / "views.sql").read_text("utf-8"),
        re.S | re.M,
    )
    ctes: list[str] = []
    for name, body in reversed(views):
        if re.search(rf"\b(FROM|JOIN) {name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS (\n{body}\n)")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
