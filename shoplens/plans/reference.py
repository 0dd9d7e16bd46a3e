"""Lookup of the reference SQL statements defined in ``reference_sql``."""

from __future__ import annotations

from shoplens.plans.reference_sql import REFERENCE


def reference_sql(name: str) -> str | None:
    """The reference statement of job ``name``, or None when the job has none."""
    return REFERENCE.get(name)
