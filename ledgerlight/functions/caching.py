"""Caching for large column expressions, which take longer to build and compile than a small query takes to run."""

from collections.abc import Callable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a column builder by its arguments. Cached columns are reused only within the same SparkContext."""
    cached_build = cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def runtime_literal(value: Column | int) -> Column:
    """Wrap a per-run constant so that Spark does not inline it in generated code.

    A plain literal is inlined, so every load and streaming micro-batch would have to recompile and warm up its wide
    projection. Inside a higher-order function the value is looked up at runtime, so the compiled code is reused.
    """
    return F.transform(F.array(F.lit(value)), lambda x: x)[0]
