"""Reference queries in plain DuckDB SQL for validating job results on small datasets.

A job's query is ``sql/<job name>.sql`` in its package. It reads the registry's tables by name,
and may use the shared relations in ``plans/sql``, which are included as CTEs.
"""

import re
from collections.abc import Callable
from importlib.resources import files

# In dependency order: each relation may reference those listed before it.
_SHARED_RELATIONS = (
    "typed_rows",
    "typed_trials",
    "listed_conditions",
    "typed_updates",
    "newest_updates",
    "csv_records",
    "typed_records",
)


def build_reference_query(job: Callable) -> str | None:
    """Return a self-contained reference query for the job, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / "sql" / f"{job.__name__}.sql").is_file()
    ):
        return None
    query = sql_file.read_text(encoding="utf-8")
    ctes: list[str] = []
    for name in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b{name}\b", "".join([query, *ctes])):
            body = (files("trialmill.plans") / "sql" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{name} AS (\n{body})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
