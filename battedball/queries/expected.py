"""Independent DuckDB SQL reference implementations that give each query's expected result.

``sql/<query>.sql`` reads the input tables by name. It may also read shared CTEs, defined in
``sql/shared/<step>.sql``, by declaring them on its first line as ``-- uses: step, step``.
Within a CTE, ``{input}`` is a placeholder for the CTE listed immediately before it.
"""

from importlib.resources import files
from itertools import pairwise

_SQL_FOLDER = files(__package__) / "sql"
_USES_PREFIX = "-- uses: "


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    )


def build_query_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for the query, including its shared CTEs."""
    sql = (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_shared_steps(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_shared_steps(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a statement uses, in dependency order."""
    first_line = sql.partition("\n")[0]
    cte_names = (
        first_line.removeprefix(_USES_PREFIX).split(", ")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    ctes = {}
    for previous_name, name in pairwise(["", *cte_names]):
        cte_sql = (_SQL_FOLDER / "shared" / f"{name}.sql").read_text(encoding="utf-8")
        ctes |= _resolve_shared_steps(cte_sql) | {
            name: cte_sql.replace("{input}", previous_name)
        }
    return ctes
