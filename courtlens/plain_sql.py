"""DuckDB SQL reference implementations for jobs with exact results.

A ``<function name>.sql`` file next to the job's module defines what the function returns with its default
arguments. The SQL favours clarity over scalability, and the tests compare its output with the job's.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "records" / "parsed_sources.sql"


def get_sql_path(job: Callable) -> Path:
    """Return the path of the job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_job_sql(job: Callable) -> str:
    """Return a single SQL statement that computes the job's result from the source tables."""
    return prepend_shared_views(get_sql_path(job).read_text(encoding="utf-8"))


def prepend_shared_views(query: str) -> str:
    """Prepend the shared view definitions, such as ``passes`` and ``stays``, to a query."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    )
