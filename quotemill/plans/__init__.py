"""User-facing jobs and reports: functions that take a Spark session and a folder of input tables.

A plan only connects inputs, operators and outputs. Its keyword arguments are its settings, and
``python -m quotemill`` exposes them as options. A plan that writes takes an ``output`` folder and
resumes from it; without one it starts a new run under ``spark.checkpoint.dir``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


def get_sql_statement(name: str) -> str:
    """Return the DuckDB reference query for the plan ``name``, over views of the input tables.

    The queries favour readability over speed, and the tests compare each plan with its query. A
    query may select from any other file in ``sql`` or ``sql/views`` by that file's name.
    """
    sql_by_name = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        table_refs = re.findall(
            r"(?:FROM|JOIN) (\w+)(?:, (\w+))?", sql_by_name[current]
        )
        dependencies[current] = sorted(
            {table for pair in table_refs for table in pair} & sql_by_name.keys()
        )
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = [
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dir = files(__name__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (*sql_dir.iterdir(), *(sql_dir / "views").iterdir())
        if file.name.endswith(".sql")
    }
