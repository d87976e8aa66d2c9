"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Spark evaluates an expression anew for every element when a lambda refers to it from
    outside; as the argument of a lambda it is a plain variable.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
