"""The JSON list of ``{"name": ..., "value": ...}`` objects a chart consumes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_json(name: Column | str, value: Column | str) -> Column:
    """Aggregate expression: compact JSON array of (name, value) objects.

    Objects are sorted by name in binary order with null first, then by
    value; a null name is written as ``null``; an empty group gives ``[]``.
    The group holds one entry per counter row of a report (one per course),
    so its size is bounded by the catalogue, not by the click volume.
    """
    n = F.col(name) if isinstance(name, str) else name
    v = F.col(value) if isinstance(value, str) else value
    entries = F.sort_array(F.collect_list(F.struct(n.alias("name"), v.alias("value"))))
    return F.to_json(entries, {"ignoreNullFields": "false"})

