"""Helpers that avoid rebuilding or re-evaluating column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Result = TypeVar("Result")


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a column expression builder per SparkContext, since building each expression node costs a JVM call."""

    @lru_cache(maxsize=8)
    def build_cached(_context: SparkContext, *args: object) -> Result:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator expression to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the column's expression into the predicate, so
    expensive parsing would otherwise be re-evaluated for every predicate on its result.
    """
    return F.explode(F.array(value))
