"""Collects the DuckDB statements that the job modules define beside their jobs.

A job ``name`` has a statement when its module defines ``NAME_SQL``.
"""

from __future__ import annotations

from edgescore.plans import citation_jobs, ingest_jobs, metric_jobs, pair_jobs, text_jobs

_MODULES = (text_jobs, pair_jobs, metric_jobs, ingest_jobs, citation_jobs)


def all_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over the tables registered under their names."""
    out = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out[attr[: -len("_SQL")].lower()] = getattr(module, attr)
    return out
