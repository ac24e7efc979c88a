"""Reference SQL for cross-checking results. Most jobs have an equivalent DuckDB query next to their code.

The queries read the raw extracts as views named after their files, and share no logic with the Spark jobs.
The tests compare the two results. The queries can also be used to verify a metric on a small copy of the data.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "sources" / "sql" / "source_views.sql"
_VIEW_PATTERN = re.compile(r"^CREATE VIEW (\w+) AS\s(.*?);$", re.MULTILINE | re.DOTALL)


def with_shared_views(query: str) -> str:
    """Prepend the shared views that the query depends on as CTEs."""
    ctes: list[str] = []
    for name, definition in reversed(
        _VIEW_PATTERN.findall(_SHARED_VIEWS_PATH.read_text())
    ):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS ({definition})")
    return (
        "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes), query)
        if ctes
        else query
    )


def load_job_sql(job: Callable) -> str | None:
    """Load ``sql/<job name>.sql`` with the shared views it depends on, or return None if the file is missing."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_shared_views(path.read_text()) if path.exists() else None
