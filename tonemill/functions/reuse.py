"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def prevent_pushdown(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute the expression.

    Select the result as a top-level column. The optimizer pushes a filter below a projection by
    inlining the expressions it references, but cannot push it below a generator.
    """
    return explode(array(value))
