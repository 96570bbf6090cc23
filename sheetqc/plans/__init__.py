"""Whole jobs composed from the operators.

Some jobs have a DuckDB statement of what they return, kept beside them as
``<what it computes>.sql`` over the workspace's tables registered as views.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` kept beside the jobs."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
