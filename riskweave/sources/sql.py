"""Reference queries, in DuckDB SQL, that define each job's expected output.

They favour clarity over performance, run on a single machine, and serve as an independent test oracle.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def load_reference_sql(job: Callable) -> str | None:
    """Load the query from the ``.sql`` file named after the job, prefixed with the shared views, or None if missing."""
    query_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not query_path.exists():
        return None
    views_path = Path(__file__).with_name("shared_views.sql")
    return f"{views_path.read_text('utf-8')}SELECT * FROM (\n{query_path.read_text('utf-8')})"
