"""Constant arrays for row-local lookups into small, bounded model tables.

A fitted model holds at most (classes x vocabulary cap) numbers. Embedding them as one
constant array lets every task look up a weight by index with ``element_at`` instead
of joining and regrouping the document-term table. The array is built from one string
literal that Catalyst folds once on the driver, which avoids an expression tree with
one node per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(values: Sequence[float]) -> Column:
    """A constant array<double> holding exactly ``values``."""
    if not values:
        return F.array().cast("array<double>")
    text = ",".join(repr(float(v)) for v in values)
    return F.split(F.lit(text), ",").cast("array<double>")
