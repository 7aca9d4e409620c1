"""Helpers that avoid rebuilding or re-evaluating expensive expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a large expression per SparkContext, since building it takes hundreds of JVM calls."""
    cached_build = lru_cache(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def optimizer_barrier(expr: Column) -> Column:
    """Evaluate an expression once per row at this point in the plan. Use it as a top-level column of a select.

    The optimizer ignores the cost of expressions when it inlines them into filters or pushes them below a
    distinct. It does neither with the output of a generator.
    """
    return explode(array(expr))
