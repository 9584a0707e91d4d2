"""Reference SQL queries for cross-checking job results against a second engine.

The queries target DuckDB, refer to the input tables by name and assume the default settings.
They share no code with the Spark jobs and are not designed to scale.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_cross_check_sql(job: Callable) -> str | None:
    """Return the reference query for `job`, or None if it has no single correct result."""
    package = job.__module__.rpartition(".")[0]
    query_path = package and files(package) / "sql" / f"{job.__name__}.sql"
    if not (query_path and query_path.is_file()):
        return None
    shared_ctes = (
        files("hearthline.plans") / "sql" / "shared_relations.sql"
    ).read_text()
    cte_pattern = "|".join(
        re.findall(r"^(?:WITH )?(\w+) AS ", shared_ctes, re.MULTILINE)
    )
    uses_shared_ctes = re.search(rf"\b({cte_pattern})\b", query_path.read_text())
    return f"{shared_ctes if uses_shared_ctes else ''}SELECT * FROM (\n{query_path.read_text()})"
